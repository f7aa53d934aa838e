SELECT asset_id, asset_name, asset_type
FROM registry
WHERE asset_id NOT IN (
    SELECT asset_id FROM orphan_assets UNION SELECT parent_id FROM graph_edges UNION SELECT child_id FROM graph_edges
)
