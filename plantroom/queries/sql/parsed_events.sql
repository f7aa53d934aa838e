WITH present AS (
    SELECT ingest_seq, make_timestamp(epoch_us(landed_at)) AS landed_at,
           CASE WHEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
                THEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) END
    FROM raw_events
)
SELECT *,
       CASE WHEN strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts
                 AND length(ts) = 19 AND ts >= '0001'
            THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS instant,
       min(ingest_seq) OVER (PARTITION BY event_id, ts, asset_id, event_type, severity, message) AS original_seq
FROM present
