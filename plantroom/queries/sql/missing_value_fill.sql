WITH recent AS (
    SELECT *,
           last(if(humidity IS NULL, NULL, {'ts': ts, 'value': humidity}) IGNORE NULLS) OVER so_far AS last_humidity,
           last(if(pressure IS NULL, NULL, {'ts': ts, 'value': pressure}) IGNORE NULLS) OVER so_far AS last_pressure,
           last(if(vibration IS NULL, NULL, {'ts': ts, 'value': vibration}) IGNORE NULLS) OVER so_far AS last_vibration
    FROM clean_telemetry
    WINDOW so_far AS (PARTITION BY asset_id, sensor_id ORDER BY ts, ingest_seq)
), offered AS (
    SELECT *, [humidity, pressure, vibration] AS own,
           [CASE WHEN sensor_id IS NOT NULL AND known.ts >= ts - INTERVAL 1 HOUR THEN known.value END
            FOR known IN [last_humidity, last_pressure, last_vibration]] AS carried
    FROM recent
)
SELECT ingest_seq, asset_id, sensor_id, ts, coalesce(own[1], carried[1]) AS humidity,
       coalesce(own[2], carried[2]) AS pressure, coalesce(own[3], carried[3]) AS vibration,
       len([place FOR place IN [1, 2, 3] IF own[place] IS NULL AND carried[place] IS NOT NULL])::INT AS filled_count
FROM offered
