WITH arrived AS (
    SELECT *, date_trunc('hour', ts) AS hour_timestamp
    FROM clean_telemetry
    JOIN (SELECT original_seq AS ingest_seq, min(landed_at) AS batch FROM parsed_telemetry GROUP BY 1)
    USING (ingest_seq)
), watermarks AS (
    SELECT batch,
           max(max(ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR
               AS on_arrival,
           max(max(ts)) OVER () - INTERVAL 24 HOUR AS at_end
    FROM arrived
    GROUP BY batch
)
SELECT hour_timestamp, site_id, building_id, asset_id, count(*) AS reading_count,
       avg(power_consumption) AS avg_power, sum(power_consumption) / 4 AS energy_kwh
FROM arrived JOIN watermarks USING (batch)
WHERE site_id IS NOT NULL AND building_id IS NOT NULL
  AND (on_arrival IS NULL OR on_arrival < hour_timestamp + INTERVAL 1 HOUR)
  AND at_end >= hour_timestamp + INTERVAL 1 HOUR
GROUP BY ALL
