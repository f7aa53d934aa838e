SELECT ingest_seq, event_id, ts AS ts_text, asset_id, event_type, severity, message FROM parsed_events
