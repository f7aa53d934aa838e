WITH updates AS (
    SELECT ingest_seq,
           CASE WHEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
                THEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) END
    FROM asset_updates
), merged AS (
    SELECT * EXCLUDE (ingest_seq, delivery)
    FROM (SELECT *, 1 AS delivery FROM registry UNION ALL BY NAME SELECT *, 2 AS delivery FROM updates)
    WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY delivery DESC, ingest_seq DESC) = 1
)
SELECT *,
       CASE WHEN asset_id NOT IN (SELECT asset_id FROM registry) THEN 'inserted'
            WHEN asset_id IN (SELECT asset_id FROM (FROM merged EXCEPT FROM dim_asset)) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
