SELECT asset_id, min(ts) AS alert_ts, arg_min(in_window, ts) AS fault_count
FROM (
    SELECT asset_id, ts, count(*) OVER (PARTITION BY asset_id ORDER BY ts RANGE INTERVAL 30 DAY PRECEDING) AS in_window
    FROM clean_faults
    WHERE event_id IS NOT NULL
)
WHERE in_window > 10
GROUP BY ALL
