SELECT counts['assets total_records'] AS assets_total, counts['assets duplicates'] AS assets_duplicates,
       counts['telemetry total_records'] AS telemetry_total, counts['telemetry duplicates'] AS telemetry_duplicates,
       counts['events total_records'] AS events_total, counts['events duplicates'] AS events_duplicates,
       counts['telemetry invalid_asset_ids_count'] AS invalid_asset_ids,
       counts['telemetry invalid_timestamps_count'] AS invalid_timestamps,
       counts['telemetry temp_outliers_count'] + counts['telemetry power_outliers_count'] AS outlier_readings,
       counts['telemetry late_arriving_count'] AS late_rows
FROM (SELECT map_from_entries(list((feed || ' ' || metric, value))) AS counts FROM quality_report)
