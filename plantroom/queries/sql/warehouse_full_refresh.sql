SELECT 'dim_site' AS table_name, count(*) AS row_count, NULL::DOUBLE AS energy_kwh FROM dim_site
UNION ALL SELECT 'dim_building', count(*), NULL FROM dim_building
UNION ALL SELECT 'dim_asset', count(*), NULL FROM dim_asset
UNION ALL SELECT 'dim_time', count(*), NULL FROM dim_time
UNION ALL SELECT 'fact_telemetry', count(*), NULL FROM fact_telemetry
UNION ALL SELECT 'fact_energy', count(*), coalesce(sum(power_consumption) / 4, 0) FROM fact_energy
UNION ALL SELECT 'fact_event', count(*), NULL FROM fact_event
UNION ALL SELECT 'agg_hourly_energy', count(*), coalesce(sum(energy_kwh), 0) FROM agg_hourly_energy
UNION ALL SELECT 'agg_daily_asset_utilization', count(*), NULL FROM agg_daily_asset_utilization
UNION ALL SELECT 'agg_daily_environmental_conditions', count(*), NULL FROM agg_daily_environmental_conditions
UNION ALL SELECT 'agg_daily_fault_statistics', count(*), NULL FROM agg_daily_fault_statistics
UNION ALL SELECT 'agg_site_metrics', count(*), coalesce(sum(total_energy_kwh), 0) FROM agg_site_metrics
UNION ALL SELECT 'agg_building_metrics', count(*), coalesce(sum(total_energy_kwh), 0) FROM agg_building_metrics
UNION ALL SELECT 'agg_asset_metrics', count(*), coalesce(sum(total_energy_kwh), 0) FROM agg_asset_metrics
