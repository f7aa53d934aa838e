SELECT ingest_seq, event_id, instant AS ts, asset_id, event_type, severity, message
FROM parsed_events
WHERE ingest_seq = original_seq AND asset_id IN (SELECT asset_id FROM registry) AND instant IS NOT NULL
