"""Tests for incremental loads into stored tables, including restarts and reruns."""

import pytest

from plantroom.feeds import EVENTS
from plantroom.plans.silver import SilverFeed
from tests.rows import (
    timestamp_at,
    date_at,
    make_event,
    make_registry,
    collect_rows,
    table,
)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplicates_across_loads_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("plantroom.plans.silver.MAX_BROADCAST_ROWS", broadcast_limit)
    silver = SilverFeed(spark, str(tmp_path), EVENTS)
    first_load = [make_event("e1"), make_event("e2", timestamp_at(days=1))]
    silver.add(table(spark, "raw_events", first_load), make_registry(spark), 0)
    assert silver.add(
        table(spark, "raw_events", [*first_load, make_event("e3")]),
        make_registry(spark),
        1,
    ) == [date_at(0)]
    assert collect_rows(silver.clean(), "event_id", "load_id") == [
        ("e1", 0),
        ("e2", 0),
        ("e3", 1),
    ]


def test_stale_load_id_cannot_overwrite_stored_rows(spark, tmp_path):
    silver = SilverFeed(spark, str(tmp_path), EVENTS)
    raw = table(spark, "raw_events", [make_event("e1")])
    silver.add(raw, make_registry(spark), 5)
    with pytest.raises(ValueError, match="progress folder"):
        silver.add(raw, make_registry(spark), 0)
