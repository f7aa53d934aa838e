SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       CASE table_name WHEN 'dim_asset' THEN (SELECT count(*) FROM registry) ELSE 0 END AS row_count
FROM (
    SELECT 'dim_site' AS table_name, * FROM (DESCRIBE FROM dim_site)
    UNION ALL SELECT 'dim_building', * FROM (DESCRIBE FROM dim_building)
    UNION ALL SELECT 'dim_asset', * FROM (DESCRIBE FROM dim_asset)
    UNION ALL SELECT 'dim_time', * FROM (DESCRIBE FROM dim_time)
    UNION ALL SELECT 'fact_telemetry', * FROM (DESCRIBE FROM fact_telemetry)
    UNION ALL SELECT 'fact_energy', * FROM (DESCRIBE FROM fact_energy)
    UNION ALL SELECT 'fact_event', * FROM (DESCRIBE FROM fact_event)
)
