-- Power in units of 1e-12 kW, so that 4e10 of them make a hundredth of a kWh.
SELECT asset_id, site_id, ts::DATE AS date, round(power_consumption * 1e12)::HUGEINT AS units FROM clean_telemetry
