WITH records AS (
    SELECT DISTINCT topic, ts_text, try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS instant, site_id, building_id,
           asset_id, sensor_id, operating_mode, event_id, event_type, severity, message, numbers,
           [CASE WHEN numbers[place] IS NULL THEN texts[place] END FOR place IN [2, 3, 4]] AS unreadable
    FROM message_fields
    WHERE status = 'ok'
), placed AS (
    SELECT instant::DATE AS date, numbers, event_id,
           CASE topic WHEN 'events' THEN registry.building_id ELSE records.building_id END AS building_id
    FROM records JOIN registry USING (asset_id)
    WHERE strftime(instant, '%Y-%m-%d %H:%M:%S') = ts_text AND length(ts_text) = 19 AND ts_text >= '0001'
      AND (topic = 'events' OR numbers[1] BETWEEN -50 AND 100 AND numbers[5] BETWEEN 0 AND 2000)
)
SELECT date, building_id, coalesce(sum(numbers[5]) / 4, 0) AS total_energy_kwh,
       coalesce(avg(numbers[1]), 0) AS avg_temperature, count(event_id) AS total_faults
FROM placed
WHERE building_id IS NOT NULL
GROUP BY ALL
