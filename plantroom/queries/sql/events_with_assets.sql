SELECT * FROM clean_events JOIN dim_asset USING (asset_id)
