SELECT asset_id, measure, count(*) AS total_rows, count(*) FILTER (text IS NULL) AS missing_rows,
       count(*) FILTER (text IS NOT NULL AND number IS NULL) AS non_numeric_rows
FROM (
    SELECT asset_id,
           unnest(['temperature', 'humidity', 'pressure', 'vibration', 'power_consumption']) AS measure,
           unnest([temperature, humidity, pressure, vibration, power_consumption]) AS text,
           unnest([temperature_value, humidity_value, pressure_value, vibration_value, power_value]) AS number
    FROM parsed_telemetry
    WHERE asset_id IN (SELECT asset_id FROM registry)
)
GROUP BY ALL
