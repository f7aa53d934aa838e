"""Structured Streaming jobs that incrementally update stored tables.

Readings and events can arrive days late or be redelivered days later, and both cases need exact results.
A watermark would drop late data and evict the state needed to deduplicate, so these jobs keep their
state in date-partitioned tables instead and process only the dates present in an increment. Applying an
increment is idempotent, which gives every job exactly-once semantics across restarts. Only
``closed_hours`` uses a watermark, by design, and it retains late data.
"""
