SELECT asset_id, asset_name, asset_type, count(event_id) AS fault_count
FROM clean_faults JOIN dim_asset USING (asset_id)
WHERE ts >= TIMESTAMP '2026-01-04 00:00:00' - INTERVAL 30 DAY
GROUP BY ALL
HAVING count(event_id) > 10
