SELECT asset_type, manufacturer, count(DISTINCT asset_id) AS asset_count,
       count(DISTINCT asset_id) FILTER (ts IS NOT NULL) AS faulty_assets, count(ts) AS fault_count,
       avg(date_diff('second', previous_ts, ts) / 3600) AS mean_hours_between_faults
FROM registry
LEFT JOIN (
    SELECT asset_id, ts, lag(ts) OVER (PARTITION BY asset_id ORDER BY ts) AS previous_ts FROM clean_faults
) USING (asset_id)
GROUP BY ALL
