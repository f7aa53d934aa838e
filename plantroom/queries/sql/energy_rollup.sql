WITH lines AS (
    SELECT date_trunc('month', ts)::DATE AS month_start,
           CASE grouping(site_id, building_id, asset_id)
               WHEN 0 THEN 'asset' WHEN 1 THEN 'building' WHEN 3 THEN 'site' ELSE 'total' END AS level,
           site_id, building_id, asset_id, count(*) AS reading_count, sum(power_consumption) / 4 AS energy_kwh
    FROM clean_telemetry
    GROUP BY month_start, ROLLUP (site_id, building_id, asset_id)
)
SELECT *, CASE WHEN level != 'total' THEN energy_kwh / nullif(sum(energy_kwh) OVER siblings, 0) END AS share_of_parent
FROM lines
WINDOW siblings AS (
    PARTITION BY month_start, level, CASE WHEN level != 'site' THEN site_id END,
                 CASE WHEN level = 'asset' THEN building_id END
)
