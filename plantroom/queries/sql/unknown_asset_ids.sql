SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY min(ingest_seq)) AS seen_order,
       asset_id, count(*) AS row_count, min(ingest_seq) AS first_seq
FROM unknown_asset_rows
GROUP BY feed, asset_id
