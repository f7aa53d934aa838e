SELECT asset_id, sensor_id, lag(ts) OVER (PARTITION BY asset_id, sensor_id ORDER BY ts) AS gap_start, ts AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, (gap_seconds + 450) // 900 - 1 AS missed_readings
FROM clean_telemetry
WHERE sensor_id IS NOT NULL
QUALIFY missed_readings > 0
