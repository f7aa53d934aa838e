SELECT ts::DATE AS date, site_id, building_id, asset_id, power_consumption, temperature FROM clean_telemetry
UNION ALL BY NAME
SELECT ts::DATE AS date, site_id, building_id, asset_id, event_id FROM events_with_assets
