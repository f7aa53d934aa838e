SELECT site_id, asset_id, asset_name, (row_number() OVER (PARTITION BY asset_id ORDER BY date))::INT AS day_no,
       date, total_energy_kwh, avg_temperature, total_faults
FROM agg_asset_metrics JOIN registry USING (asset_id)
