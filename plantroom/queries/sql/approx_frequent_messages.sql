SELECT message, count(*) AS estimated_count
FROM clean_events
WHERE message IS NOT NULL
GROUP BY message
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
