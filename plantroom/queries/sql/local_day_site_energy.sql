SELECT site_id, wall_clock::DATE AS local_date, zone_used,
       count(*) AS reading_count, sum(power_consumption) / 4 AS energy_kwh
FROM local_readings
WHERE site_id IS NOT NULL
GROUP BY ALL
