SELECT ts::DATE AS date, site_id, building_id, asset_id,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
FROM clean_telemetry
WHERE site_id IS NOT NULL AND building_id IS NOT NULL
GROUP BY ALL
