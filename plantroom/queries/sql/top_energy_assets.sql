SELECT (row_number() OVER (ORDER BY hundredths DESC, asset_id))::INT AS position,
       asset_id, asset_name, asset_type, site_id, hundredths / 100 AS total_energy_kwh
FROM (SELECT asset_id, (sum(units) + 20000000000) // 40000000000 AS hundredths FROM exact_readings GROUP BY ALL)
JOIN registry USING (asset_id)
QUALIFY position <= 10
