SELECT ingest_seq,
       CASE WHEN COLUMNS(* EXCLUDE (ingest_seq)) NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
            THEN COLUMNS(* EXCLUDE (ingest_seq)) END
FROM raw_assets
