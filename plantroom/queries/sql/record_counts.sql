SELECT 'assets' AS feed, count(*) AS total_records FROM raw_assets
UNION ALL SELECT 'telemetry', count(*) FROM raw_telemetry
UNION ALL SELECT 'events', count(*) FROM raw_events
