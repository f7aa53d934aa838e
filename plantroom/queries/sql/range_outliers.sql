SELECT ingest_seq, 'temperature' AS measure, asset_id, ts AS ts_text, temperature_value AS value
FROM parsed_telemetry
WHERE temperature_value NOT BETWEEN -50 AND 100
UNION ALL
SELECT ingest_seq, 'power_consumption', asset_id, ts, power_value
FROM parsed_telemetry
WHERE power_value NOT BETWEEN 0 AND 2000
