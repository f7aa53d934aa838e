SELECT feed, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, asset_id, count(*) - 1 AS surplus_rows
FROM (
    SELECT feed, ingest_seq, asset_id, original_seq FROM timed_feeds
    UNION ALL
    SELECT 'assets', ingest_seq, asset_id, NULL FROM listed_assets
)
GROUP BY feed, asset_id, original_seq
HAVING count(*) > 1
