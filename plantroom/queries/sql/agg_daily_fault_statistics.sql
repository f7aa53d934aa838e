SELECT ts::DATE AS date, asset_id, count(event_id) AS total_events,
       count(*) FILTER (event_type = 'Alarm') AS num_alarms,
       count(*) FILTER (event_type = 'Warning') AS num_warnings,
       count(*) FILTER (event_type = 'Fault') AS num_faults,
       count(*) FILTER (severity = 'High') AS num_high_severity
FROM clean_events
GROUP BY ALL
