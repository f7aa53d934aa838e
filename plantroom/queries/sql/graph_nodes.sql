SELECT * EXCLUDE (installation_date) FROM dim_asset
