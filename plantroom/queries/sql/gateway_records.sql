WITH numbered AS (
    SELECT file_id, fields, header, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM gateway_lines
    WHERE file_id IN (SELECT file_id FROM landed_file_schema_check WHERE verdict = 'accepted')
)
SELECT file_id, record_no,
       [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN text END
        FOR text IN [record[list_position(header, name)] FOR name IN fields]] AS texts,
       [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) + 0 END FOR text IN texts[6:10]] AS numbers,
       try_strptime(texts[1], '%Y-%m-%d %H:%M:%S') AS instant
FROM numbered
WHERE len(record) = len(header)
