SELECT site_id, (sum(units) // count(DISTINCT date) + 20000000000) // 40000000000 / 100 AS avg_daily_energy_kwh
FROM exact_readings
WHERE site_id IS NOT NULL
GROUP BY ALL
