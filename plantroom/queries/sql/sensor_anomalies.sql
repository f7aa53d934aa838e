SELECT ingest_seq, measure, asset_id, ts, value,
       (value - avg(value) OVER usual) / stddev_samp(value) OVER usual AS z_score
FROM clean_telemetry UNPIVOT (value FOR measure IN (temperature, vibration, power_consumption))
WHERE operating_mode IS NOT NULL
WINDOW usual AS (PARTITION BY asset_id, operating_mode, measure)
QUALIFY count(*) OVER usual >= 30 AND min(value) OVER usual < max(value) OVER usual AND abs(z_score) > 4
