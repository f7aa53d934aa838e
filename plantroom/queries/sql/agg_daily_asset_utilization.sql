SELECT ts::DATE AS date, site_id, building_id, asset_id,
       count(operating_mode) AS total_readings,
       count(*) FILTER (operating_mode = 'NORMAL') AS normal_readings,
       avg((operating_mode = 'NORMAL')::INT) AS utilization_rate
FROM clean_telemetry
WHERE site_id IS NOT NULL AND building_id IS NOT NULL
GROUP BY ALL
