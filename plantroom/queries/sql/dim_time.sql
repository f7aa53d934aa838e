SELECT ts AS time_id, hour(ts)::INT AS hour, day(ts)::INT AS day, (isodow(ts) - 1)::INT AS day_of_week,
       week(ts)::INT AS week, month(ts)::INT AS month, year(ts)::INT AS year, (isodow(ts) > 5)::INT AS is_weekend
FROM (SELECT ts FROM clean_telemetry UNION SELECT ts FROM clean_events)
