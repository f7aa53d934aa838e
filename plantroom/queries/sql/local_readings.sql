SELECT reading.*, coalesce(zoned.timezone, 'UTC') AS zone_used, timezone(zone_used, timezone('UTC', ts)) AS wall_clock
FROM clean_telemetry AS reading
LEFT JOIN (
    FROM site_directory
    WHERE contains(timezone, '/') AND timezone NOT LIKE 'SystemV/%'
      AND timezone IN (SELECT name FROM pg_timezone_names())
) AS zoned USING (site_id)
