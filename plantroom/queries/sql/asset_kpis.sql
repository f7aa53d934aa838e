SELECT asset_id, sum(total_energy_kwh) AS total_energy_kwh, avg(avg_temperature) AS avg_temperature,
       sum(total_faults)::BIGINT AS total_faults
FROM agg_asset_metrics
GROUP BY ALL
