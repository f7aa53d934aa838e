SELECT row_number() OVER (ORDER BY ingest_seq) AS energy_id, ts, site_id, building_id, asset_id, power_consumption
FROM clean_telemetry
