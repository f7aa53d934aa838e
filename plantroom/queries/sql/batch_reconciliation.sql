SELECT feed, landed_at, count(*) AS raw_rows,
       count(*) FILTER (ingest_seq != original_seq) AS repeat_rows,
       count(*) FILTER (ingest_seq = original_seq AND kept IS NULL) AS rejected_rows,
       count(kept) AS clean_rows,
       count(kept) FILTER (instant < landed_at - INTERVAL 24 HOUR) AS delayed_rows
FROM timed_feeds
LEFT JOIN (
    SELECT 'telemetry' AS feed, ingest_seq, true AS kept FROM clean_telemetry
    UNION ALL
    SELECT 'events', ingest_seq, true FROM clean_events
) USING (feed, ingest_seq)
GROUP BY ALL
