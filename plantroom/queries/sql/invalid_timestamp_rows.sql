SELECT feed, ingest_seq, asset_id, ts AS ts_text, CASE WHEN ts IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM timed_feeds
WHERE instant IS NULL
