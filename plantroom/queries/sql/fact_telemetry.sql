SELECT row_number() OVER (ORDER BY ingest_seq) AS telemetry_id, * EXCLUDE (ingest_seq, power_consumption)
FROM clean_telemetry
