WITH latest AS (
    SELECT asset_id, ts AS last_reported_time,
           max(temperature) AS temperature, max(power_consumption) AS power_consumption
    FROM clean_telemetry
    GROUP BY asset_id, ts
    QUALIFY ts = max(ts) OVER (PARTITION BY asset_id)
)
SELECT asset_id,
       CASE WHEN last_reported_time IS NULL THEN 'never_reported'
            WHEN last_reported_time < max(last_reported_time) OVER () - INTERVAL 24 HOUR THEN 'silent'
            ELSE 'reporting' END AS status,
       last_reported_time, temperature, power_consumption
FROM registry LEFT JOIN latest USING (asset_id)
