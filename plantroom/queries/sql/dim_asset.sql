SELECT * EXCLUDE (ingest_seq) FROM registry
