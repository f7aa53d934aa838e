SELECT ingest_seq, asset_id, ts AS ts_text, temperature AS temperature_text, power_consumption AS power_text,
       concat_ws(',',
           CASE WHEN asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM registry) THEN 'unknown_asset' END,
           CASE WHEN instant IS NULL THEN 'invalid_time' END,
           CASE WHEN temperature_value IS NULL THEN 'temperature_unreadable'
                WHEN temperature_value NOT BETWEEN -50 AND 100 THEN 'temperature_out_of_range' END,
           CASE WHEN power_value IS NULL THEN 'power_unreadable'
                WHEN power_value NOT BETWEEN 0 AND 2000 THEN 'power_out_of_range' END) AS reasons
FROM parsed_telemetry
WHERE ingest_seq = original_seq AND ingest_seq NOT IN (SELECT ingest_seq FROM clean_telemetry)
