WITH marked AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY asset_id ORDER BY ts, ingest_seq) + INTERVAL 30 MINUTE AS opens
    FROM clean_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY ts, ingest_seq) AS burst_no FROM marked
)
SELECT asset_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS event_count, count(*) FILTER (event_type = 'Fault') AS fault_count
FROM numbered
GROUP BY asset_id, burst_no
