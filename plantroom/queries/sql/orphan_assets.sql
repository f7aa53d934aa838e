SELECT asset_id, asset_name, asset_type FROM registry WHERE site_id IS NULL OR building_id IS NULL
