SELECT ingest_seq, asset_id, ts, sensor_id, temperature, humidity, pressure, vibration, power_consumption
FROM clean_telemetry
QUALIFY ts >= max(ts) OVER (PARTITION BY asset_id) - INTERVAL 24 HOUR
