WITH windows AS (
    SELECT fault.ingest_seq, fault.asset_id, fault.ts, count(reading.ts) AS reading_count,
           avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(power_consumption) AS avg_power
    FROM clean_faults AS fault
    LEFT JOIN clean_telemetry AS reading
           ON reading.asset_id = fault.asset_id AND reading.ts >= fault.ts - INTERVAL 1 HOUR AND reading.ts < fault.ts
    GROUP BY ALL
)
SELECT windows.*, reading.ts AS last_reading_ts
FROM windows
ASOF LEFT JOIN clean_telemetry AS reading ON reading.asset_id = windows.asset_id AND windows.ts > reading.ts
