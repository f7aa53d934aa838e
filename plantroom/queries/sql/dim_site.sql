SELECT DISTINCT site_id, replace(site_id, 'SITE_', 'Site ') AS site_name FROM registry WHERE site_id IS NOT NULL
