"""Tests for replaying quarantined rows. All invalid values are synthetic test data."""

import pytest
from plantroom.functions.parsing import to_instant
from plantroom.queries.loading import KNOWN_TIME_FORMATS
from plantroom.session import settings
from tests.rows import make_event, datetime_at, collect_rows, table


def test_known_formats_parse_strictly_as_utc_even_in_session_dst_gap(spark):
    valid_texts = ["2025-03-09 02:30:00", "2025-03-09T02:30:00Z", "09/03/2025 02:30"]
    invalid_texts = [
        " 09/03/2025 02:30",
        "9/3/2025 02:30",
        "30/02/2025 02:30",
        "09/03/0000 02:30",
        "09/03/2025 24:00",
    ]
    invalid_texts += [
        "2025-03-09t02:30:00z",
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z\n",
        "2025-03-09T02:30:60Z",
        None,
    ]
    raw = table(
        spark,
        "raw_events",
        [make_event("e", text) for text in valid_texts + invalid_texts],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = collect_rows(
            raw.select("ingest_seq", to_instant("ts", KNOWN_TIME_FORMATS))
        )
    assert [ts for _, ts in actual] == [datetime_at(days=6, minutes=150)] * 3 + [
        None
    ] * len(invalid_texts)
