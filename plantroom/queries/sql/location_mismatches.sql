SELECT asset_id, reading.site_id AS reported_site_id, reading.building_id AS reported_building_id,
       registry.site_id AS registry_site_id, registry.building_id AS registry_building_id,
       count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_telemetry AS reading JOIN registry USING (asset_id)
WHERE reading.site_id != coalesce(registry.site_id, '') OR reading.building_id != coalesce(registry.building_id, '')
GROUP BY ALL
