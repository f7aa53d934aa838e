SELECT ends.*, asset_name AS related_name, asset_type AS related_type
FROM (
    SELECT child_id AS asset_id, 'parent' AS relation, parent_id AS related_id FROM graph_edges
    UNION ALL
    SELECT parent_id, 'child', child_id FROM graph_edges
) AS ends
JOIN registry ON registry.asset_id = related_id
