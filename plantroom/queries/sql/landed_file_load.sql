SELECT file_id, record_no, instant AS ts, texts[2] AS site_id, texts[3] AS building_id, texts[4] AS asset_id,
       texts[5] AS sensor_id, numbers[1] AS temperature, numbers[2] AS humidity, numbers[3] AS pressure,
       numbers[4] AS vibration, numbers[5] AS power_consumption, texts[11] AS operating_mode
FROM gateway_records
WHERE strftime(instant, '%Y-%m-%d %H:%M:%S') = texts[1] AND length(texts[1]) = 19 AND texts[1] >= '0001'
  AND texts[4] IN (SELECT asset_id FROM registry)
  AND numbers[1] BETWEEN -50 AND 100 AND numbers[5] BETWEEN 0 AND 2000
QUALIFY row_number() OVER (
    PARTITION BY texts[1:5], texts[11], numbers,
                 [CASE WHEN numbers[place] IS NULL THEN texts[place + 5] END FOR place IN [2, 3, 4]]
    ORDER BY file_id, record_no
) = 1
