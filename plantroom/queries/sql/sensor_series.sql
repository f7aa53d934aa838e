SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY ts, ingest_seq) AS point_no,
       ts, temperature, humidity, pressure, vibration
FROM clean_telemetry
