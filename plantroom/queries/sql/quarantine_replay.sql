WITH originals AS (
    SELECT 'telemetry' AS feed, ingest_seq, asset_id, ts AS ts_text, instant,
           [site_id, building_id, sensor_id, operating_mode] AS texts,
           [temperature_value, humidity_value, pressure_value, vibration_value, power_value] AS numbers,
           temperature_value BETWEEN -50 AND 100 AND power_value BETWEEN 0 AND 2000 AS in_range
    FROM parsed_telemetry WHERE ingest_seq = original_seq
    UNION ALL
    SELECT 'events', ingest_seq, asset_id, ts, instant, [event_id, event_type, severity, message], [], true
    FROM parsed_events WHERE ingest_seq = original_seq
), tried AS (
    SELECT *, coalesce(in_range AND asset_id IN (SELECT asset_id FROM registry), false) AS otherwise_clean,
           try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') AS iso, try_strptime(ts_text, '%d/%m/%Y %H:%M') AS day_first
    FROM originals
), timed AS (
    SELECT *,
           CASE WHEN strftime(iso, '%Y-%m-%dT%H:%M:%SZ') = ts_text AND year(iso) BETWEEN 1 AND 9999 THEN iso
                WHEN strftime(day_first, '%d/%m/%Y %H:%M') = ts_text AND year(day_first) BETWEEN 1 AND 9999
                THEN day_first
                ELSE instant END AS ts
    FROM tried
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY feed, asset_id, ts, texts, numbers ORDER BY instant IS NULL, ingest_seq)
               AS copy_no
    FROM timed
)
SELECT feed, ingest_seq, asset_id, ts,
       CASE WHEN NOT otherwise_clean OR ts IS NULL THEN 'rejected'
            WHEN copy_no > 1 THEN 'duplicate'
            ELSE 'recovered' END AS outcome
FROM ranked
WHERE NOT otherwise_clean OR instant IS NULL
