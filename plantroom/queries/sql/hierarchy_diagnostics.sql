SELECT *,
       asset_id IN (SELECT child_id FROM graph_edges) AS has_parent,
       (SELECT count(*) FROM graph_edges WHERE parent_id = node.asset_id) AS child_count,
       (SELECT count(*) FROM downstream_impact WHERE source_id = node.asset_id) AS downstream_count,
       asset_id IN (SELECT asset_id FROM orphan_assets) AS is_orphan,
       asset_id IN (SELECT asset_id FROM disconnected_assets) AS is_disconnected
FROM graph_nodes AS node
