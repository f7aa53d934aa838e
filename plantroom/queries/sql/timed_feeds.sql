SELECT 'telemetry' AS feed, ingest_seq, original_seq, landed_at, asset_id, ts, instant FROM parsed_telemetry
UNION ALL
SELECT 'events', ingest_seq, original_seq, landed_at, asset_id, ts, instant FROM parsed_events
