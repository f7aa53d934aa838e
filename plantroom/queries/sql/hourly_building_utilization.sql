SELECT *, (20000 * normal_readings + total_readings) // (2 * total_readings) / 100 AS utilization_percentage
FROM (
    SELECT building_id, date_trunc('hour', ts) AS hour_timestamp,
           count(*) FILTER (operating_mode = 'NORMAL') AS normal_readings, count(*) AS total_readings
    FROM clean_telemetry
    WHERE building_id IS NOT NULL
    GROUP BY ALL
)
