SELECT * EXCLUDE (ingest_seq), ingest_seq, count(*) OVER (PARTITION BY event_id) AS versions
FROM clean_events
WHERE event_id IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY event_id)
