SELECT file_id,
       coalesce(array_to_string([name FOR name IN fields IF NOT list_contains(header, name)], ','), '')
           AS missing_columns,
       len([name FOR name IN header IF NOT list_contains(fields, name)]) AS extra_columns,
       len(records) AS record_count,
       len([record FOR record IN records IF len(record) != len(header)]) AS malformed_records,
       CASE WHEN missing_columns = '' AND len(header) - extra_columns = 11
            THEN 'accepted' ELSE 'diverted' END AS verdict
FROM gateway_lines
