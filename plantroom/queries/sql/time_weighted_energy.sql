WITH lasting AS (
    SELECT *,
           lead(ts, 1, ts + INTERVAL 15 MINUTE) OVER (PARTITION BY asset_id, sensor_id ORDER BY ts, ingest_seq) AS ends,
           least(date_diff('second', ts, ends), 3600) / 3600 AS hours
    FROM clean_telemetry
    WHERE sensor_id IS NOT NULL
)
SELECT asset_id, ts::DATE AS date, sum(hours) AS covered_hours, sum(power_consumption * hours) AS integrated_kwh,
       sum(power_consumption) / 4 AS nominal_kwh
FROM lasting
GROUP BY ALL
