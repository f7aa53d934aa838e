SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY ingest_seq) AS position,
       asset_id, asset_name, asset_type
FROM registry
WHERE site_id IS NOT NULL
