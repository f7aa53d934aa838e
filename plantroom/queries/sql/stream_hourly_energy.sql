SELECT * FROM agg_hourly_energy
