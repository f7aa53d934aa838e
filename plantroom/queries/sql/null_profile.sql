SELECT 'assets' AS feed, *
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (ingest_seq))) FROM listed_assets)
UNPIVOT (missing_rows FOR field IN (COLUMNS(*)))
UNION ALL
SELECT 'telemetry', *
FROM (
    SELECT count(*) - count(COLUMNS(['ts', 'site_id', 'building_id', 'asset_id', 'sensor_id', 'temperature',
                                     'humidity', 'pressure', 'vibration', 'power_consumption', 'operating_mode']))
    FROM parsed_telemetry
)
UNPIVOT (missing_rows FOR field IN (COLUMNS(*)))
UNION ALL
SELECT 'events', *
FROM (
    SELECT count(*) - count(COLUMNS(['event_id', 'ts', 'asset_id', 'event_type', 'severity', 'message']))
    FROM parsed_events
)
UNPIVOT (missing_rows FOR field IN (COLUMNS(*)))
