SELECT ingest_seq, asset_id, instant AS ts, date_diff('second', instant, max(instant) OVER ()) AS seconds_behind
FROM parsed_telemetry
QUALIFY seconds_behind > 86400
