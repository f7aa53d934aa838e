SELECT asset_id, list_min(trail) AS cycle_id, len(trail) AS cycle_length
FROM upward_walks JOIN graph_edges ON child_id = top_id AND parent_id = asset_id
