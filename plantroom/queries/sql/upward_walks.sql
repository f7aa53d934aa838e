WITH RECURSIVE walks(asset_id, top_id, trail) AS (
    SELECT asset_id, asset_id, [asset_id] FROM registry
    UNION ALL
    SELECT asset_id, parent_id, list_prepend(parent_id, trail)
    FROM walks JOIN graph_edges ON child_id = top_id
    WHERE NOT list_contains(trail, parent_id)
)
SELECT *, (len(trail) - 1)::INT AS depth FROM walks
