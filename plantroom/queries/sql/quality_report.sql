SELECT feed, 'total_records' AS metric, total_records AS value FROM record_counts
UNION ALL SELECT feed, 'duplicates', duplicates FROM duplicate_counts
UNION ALL SELECT feed, 'missing_values.' || field, missing_rows FROM null_profile
UNION ALL SELECT 'telemetry', 'invalid_asset_ids_count', count(*) FROM unknown_asset_rows WHERE feed = 'telemetry'
UNION ALL SELECT 'events', 'invalid_asset_ids_count', count(*) FROM unknown_asset_rows WHERE feed = 'events'
UNION ALL SELECT 'telemetry', 'invalid_timestamps_count', count(*) FROM invalid_timestamp_rows WHERE feed = 'telemetry'
UNION ALL SELECT 'events', 'invalid_timestamps_count', count(*) FROM invalid_timestamp_rows WHERE feed = 'events'
UNION ALL SELECT 'telemetry', 'temp_outliers_count', count(*) FROM range_outliers WHERE measure = 'temperature'
UNION ALL SELECT 'telemetry', 'power_outliers_count', count(*) FROM range_outliers WHERE measure != 'temperature'
UNION ALL SELECT 'telemetry', 'late_arriving_count', count(*) FROM late_arrivals
