SELECT ingest_seq, instant AS ts, site_id, building_id, asset_id, sensor_id,
       temperature_value AS temperature, humidity_value AS humidity, pressure_value AS pressure,
       vibration_value AS vibration, power_value AS power_consumption, operating_mode
FROM parsed_telemetry
WHERE ingest_seq = original_seq
  AND asset_id IN (SELECT asset_id FROM registry)
  AND instant IS NOT NULL
  AND temperature_value BETWEEN -50 AND 100
  AND power_value BETWEEN 0 AND 2000
