WITH present AS (
    SELECT ingest_seq, make_timestamp(epoch_us(landed_at)) AS landed_at,
           CASE WHEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
                THEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) END
    FROM raw_telemetry
), typed AS (
    SELECT *,
           CASE WHEN strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts
                     AND length(ts) = 19 AND ts >= '0001'
                THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS instant,
           [temperature, humidity, pressure, vibration, power_consumption] AS texts,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(text AS DOUBLE))
                 THEN try_cast(text AS DOUBLE) + 0 END FOR text IN texts] AS numbers
    FROM present
)
SELECT * EXCLUDE (texts, numbers),
       numbers[1] AS temperature_value, numbers[2] AS humidity_value, numbers[3] AS pressure_value,
       numbers[4] AS vibration_value, numbers[5] AS power_value,
       min(ingest_seq) OVER (
           PARTITION BY ts, site_id, building_id, asset_id, sensor_id, operating_mode, numbers,
                        [CASE WHEN numbers[place] IS NULL THEN texts[place] END FOR place IN [1, 2, 3, 4, 5]]
       ) AS original_seq
FROM typed
