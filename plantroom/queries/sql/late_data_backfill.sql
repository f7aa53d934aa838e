SELECT site_id, ts::DATE AS date, count(*) FILTER (delayed) AS delayed_readings,
       sum(power_consumption) FILTER (NOT delayed) / 4 AS energy_before_kwh,
       sum(power_consumption) / 4 AS energy_after_kwh
FROM clean_telemetry
JOIN (SELECT ingest_seq, landed_at > instant + INTERVAL 24 HOUR AS delayed FROM parsed_telemetry) USING (ingest_seq)
WHERE site_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(delayed)
