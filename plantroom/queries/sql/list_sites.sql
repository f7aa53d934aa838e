SELECT site_id FROM dim_site
