WITH days AS (
    SELECT asset_id, ts::DATE AS date, count(*) AS reading_count, sum(power_consumption) / 4 AS energy_kwh,
           avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, max(vibration) AS max_vibration
    FROM clean_telemetry
    GROUP BY ALL
)
SELECT *,
       avg_vibration / nullif((
           SELECT avg(past.avg_vibration) FROM days AS past
           WHERE past.asset_id = today.asset_id AND past.date BETWEEN today.date - 7 AND today.date - 1
       ), 0) AS vibration_ratio,
       (SELECT count(*) FROM clean_events
        WHERE asset_id = today.asset_id AND event_type = 'Warning' AND ts::DATE = today.date) AS warning_count,
       (SELECT count(*) FROM clean_faults
        WHERE asset_id = today.asset_id AND ts::DATE BETWEEN today.date - 6 AND today.date) AS faults_7d,
       CASE WHEN date < (SELECT max(date) FROM days) THEN (
           SELECT count(*) > 0 FROM clean_faults WHERE asset_id = today.asset_id AND ts::DATE = today.date + 1
       )::INT END AS fault_next_day
FROM days AS today
