SELECT (SELECT count(*) FROM graph_nodes) AS node_count, (SELECT count(*) FROM graph_edges) AS edge_count
