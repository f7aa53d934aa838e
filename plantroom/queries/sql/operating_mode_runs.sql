WITH marked AS (
    SELECT *, operating_mode IS DISTINCT FROM
              lag(operating_mode) OVER (PARTITION BY asset_id, sensor_id ORDER BY ts, ingest_seq) AS opens
    FROM clean_telemetry
    WHERE sensor_id IS NOT NULL AND operating_mode IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id, sensor_id ORDER BY ts, ingest_seq) AS run_no
    FROM marked
)
SELECT asset_id, sensor_id, run_no, operating_mode, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS reading_count, sum(power_consumption) / 4 AS energy_kwh
FROM numbered
GROUP BY ALL
