SELECT table_name, ts::DATE AS date, site_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT unnest(['fact_telemetry', 'fact_energy']) AS table_name, site_id, ts FROM clean_telemetry
    UNION ALL
    SELECT 'fact_event', NULL, ts FROM clean_events
)
GROUP BY ALL
