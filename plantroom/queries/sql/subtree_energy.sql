WITH own AS (
    SELECT asset_id, coalesce(sum(power_consumption) / 4, 0) AS kwh
    FROM dim_asset LEFT JOIN clean_telemetry USING (asset_id)
    GROUP BY ALL
)
SELECT own.asset_id, own.kwh AS own_energy_kwh,
       count(below.kwh) AS downstream_assets, coalesce(sum(below.kwh), 0) AS downstream_energy_kwh
FROM own
LEFT JOIN (SELECT source_id, kwh FROM downstream_impact JOIN own USING (asset_id)) AS below ON source_id = own.asset_id
GROUP BY ALL
