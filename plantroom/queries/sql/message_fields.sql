WITH checked AS (
    SELECT DISTINCT message_id, topic, payload,
           CASE WHEN topic NOT IN ('telemetry', 'events') THEN 'unknown_topic'
                WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS status
    FROM broker_messages
), routed AS (
    SELECT *, CASE WHEN status = 'ok' THEN payload END AS record,
           CASE WHEN topic = 'telemetry' THEN record END AS reading, CASE WHEN topic = 'events' THEN record END AS event
    FROM checked
), extracted AS (
    SELECT message_id, topic, status, record ->> 'ts' AS ts_text, reading ->> 'site_id' AS site_id,
           reading ->> 'building_id' AS building_id, record ->> 'asset_id' AS asset_id,
           reading ->> 'sensor_id' AS sensor_id, reading ->> 'temperature' AS temperature,
           reading ->> 'humidity' AS humidity, reading ->> 'pressure' AS pressure,
           reading ->> 'vibration' AS vibration, reading ->> 'power_consumption' AS power_consumption,
           reading ->> 'operating_mode' AS operating_mode, event ->> 'event_id' AS event_id,
           event ->> 'event_type' AS event_type, event ->> 'severity' AS severity, event ->> 'message' AS message
    FROM routed
), present AS (
    SELECT message_id, topic, status,
           CASE WHEN COLUMNS(* EXCLUDE (message_id, topic, status)) NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
                THEN COLUMNS(* EXCLUDE (message_id, topic, status)) END
    FROM extracted
)
SELECT *, [temperature, humidity, pressure, vibration, power_consumption] AS texts,
       [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) + 0 END FOR text IN texts] AS numbers
FROM present
