SELECT top_id AS source_id, asset_id, asset_name, asset_type, depth
FROM upward_walks JOIN registry USING (asset_id)
WHERE depth > 0
