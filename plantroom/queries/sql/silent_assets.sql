SELECT asset_id, asset_name, asset_type, site_id, last_reported_time
FROM stream_asset_status JOIN registry USING (asset_id)
WHERE status != 'reporting'
