SELECT site_id, ts::DATE AS date, sum(power_consumption) / 4 AS energy_kwh
FROM clean_telemetry
WHERE site_id IS NOT NULL
GROUP BY ALL
