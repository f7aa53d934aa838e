SELECT * FROM listed_assets
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingest_seq) = 1
