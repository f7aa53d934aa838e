WITH summits AS (
    SELECT asset_id, min(top_id) AS summit
    FROM upward_walks
    WHERE top_id NOT IN (SELECT child_id FROM graph_edges) OR top_id IN (SELECT asset_id FROM hierarchy_cycles)
    GROUP BY ALL
)
SELECT asset_id, min(asset_id) OVER connected AS system_id, count(*) OVER connected AS system_size,
       count(DISTINCT site_id) OVER connected AS site_count
FROM summits JOIN registry USING (asset_id)
WINDOW connected AS (PARTITION BY summit)
