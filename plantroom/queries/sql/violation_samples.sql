SELECT check_name, (row_number() OVER (PARTITION BY check_name ORDER BY ingest_seq))::INT AS sample_no,
       ingest_seq, ts_text, asset_id, value
FROM (
    SELECT CASE measure WHEN 'temperature' THEN 'outlier_temp' ELSE 'outlier_power' END AS check_name, *
    FROM range_outliers
    UNION ALL BY NAME
    SELECT 'late_arriving' AS check_name, ingest_seq, asset_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text
    FROM late_arrivals
)
QUALIFY sample_no <= 5
