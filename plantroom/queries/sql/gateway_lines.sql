SELECT file_id,
       ['ts', 'site_id', 'building_id', 'asset_id', 'sensor_id', 'temperature', 'humidity', 'pressure', 'vibration',
        'power_consumption', 'operating_mode'] AS fields,
       [string_split(line, ',')
        FOR line IN string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line != ''] AS lines,
       coalesce(lines[1], []) AS header,
       lines[2:] AS records
FROM landed_files
