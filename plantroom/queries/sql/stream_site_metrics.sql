SELECT * FROM agg_site_metrics
