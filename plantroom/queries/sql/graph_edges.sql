SELECT parent_asset_id AS parent_id, asset_id AS child_id
FROM registry
WHERE parent_asset_id IN (SELECT asset_id FROM registry)
