SELECT ingest_seq, landed_at, asset_id, instant AS ts, max(instant) OVER (PARTITION BY landed_at) AS batch_newest_ts
FROM parsed_telemetry
QUALIFY instant < batch_newest_ts - INTERVAL 24 HOUR
