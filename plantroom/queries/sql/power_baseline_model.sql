WITH normal AS (
    FROM clean_telemetry WHERE operating_mode = 'NORMAL'
), lines AS (
    SELECT asset_id, count(*) AS reading_count, regr_slope(power_consumption, temperature) AS slope,
           regr_intercept(power_consumption, temperature) AS intercept
    FROM normal
    GROUP BY ALL
    HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1
)
SELECT asset_id, reading_count, slope, intercept,
       sqrt(avg(pow(power_consumption - intercept - slope * temperature, 2))) AS rmse
FROM lines JOIN normal USING (asset_id)
GROUP BY ALL
