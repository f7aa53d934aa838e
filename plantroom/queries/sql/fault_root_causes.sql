WITH candidates AS (
    SELECT impact.asset_id AS impacted_id, ts AS cause_ts,
           ingest_seq AS cause_seq, source_id AS cause_asset_id, depth AS cause_depth
    FROM downstream_impact AS impact JOIN clean_faults AS cause ON cause.asset_id = source_id
)
SELECT ingest_seq, asset_id, ts, cause_seq, cause_asset_id, cause_depth
FROM clean_faults
LEFT JOIN candidates ON impacted_id = asset_id AND cause_ts BETWEEN ts - INTERVAL 15 MINUTE AND ts
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY cause_depth DESC, cause_ts, cause_seq) = 1
