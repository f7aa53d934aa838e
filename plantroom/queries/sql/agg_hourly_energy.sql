SELECT date_trunc('hour', ts) AS hour_timestamp, site_id, building_id, asset_id,
       avg(power_consumption) AS avg_power, sum(power_consumption) / 4 AS energy_kwh
FROM clean_telemetry
WHERE site_id IS NOT NULL AND building_id IS NOT NULL
GROUP BY ALL
