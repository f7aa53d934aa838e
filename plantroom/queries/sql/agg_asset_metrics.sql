SELECT date, asset_id, coalesce(sum(power_consumption) / 4, 0) AS total_energy_kwh,
       coalesce(avg(temperature), 0) AS avg_temperature, count(event_id) AS total_faults
FROM placed_activity
GROUP BY ALL
