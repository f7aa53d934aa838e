SELECT asset_id, top_id AS root_id, depth, array_to_string(trail, '>') AS path
FROM registry
LEFT JOIN (FROM upward_walks WHERE top_id NOT IN (SELECT child_id FROM graph_edges)) USING (asset_id)
