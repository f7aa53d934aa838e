SELECT site_id, date AS detection_date,
       (earlier + 20000000000) // 40000000000 / 100 AS previous_day_energy_kwh,
       (later + 20000000000) // 40000000000 / 100 AS current_day_energy_kwh,
       (20000 * (later - earlier) + earlier) // (2 * earlier) / 100 AS percentage_increase
FROM (
    SELECT site_id, date, sum(units) AS later, lag(sum(units)) OVER (PARTITION BY site_id ORDER BY date) AS earlier
    FROM exact_readings
    WHERE site_id IS NOT NULL
    GROUP BY site_id, date
)
WHERE earlier > 0 AND 2 * later > 3 * earlier
