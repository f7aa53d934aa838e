"""Tests that a registry too large to broadcast causes no extra shuffle of a large feed."""

import pytest

from plantroom.feeds import TELEMETRY
from plantroom.operators import bitmaps, cleaning
from plantroom.scratch import materialize
from plantroom.session import settings
from tests.rows import timestamp_at, make_reading, table, collect_values
from tests.usage import usage

ASSETS, READINGS = 200, 1000


@pytest.fixture
def assets(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    asset_ids = spark.range(0, ASSETS, numPartitions=1).selectExpr(
        "if(id = 0, 'A', sha2(string(id), 512)) AS asset_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        yield materialize(asset_ids)


def feed(spark, power: str, copies: int):
    unmatched_rows = [
        make_reading(asset_id=asset_id)
        for asset_id in ("unlisted", "NA", "", None, " A")
    ]
    rows = [
        make_reading(timestamp_at(minutes=minute), power) for minute in range(READINGS)
    ]
    return materialize(
        table(spark, "raw_telemetry", rows * copies + unmatched_rows).coalesce(1)
    )


def test_duplicates_are_shuffled_only_for_deduplication(spark, assets):
    raw = feed(spark, "4", copies=2)
    with usage(spark) as metrics:
        assert collect_values(
            cleaning.clean_rows(raw, assets, TELEMETRY), "ingest_seq"
        ) == list(range(1, READINGS + 1))
    assert metrics.shuffled_rows < 2 * READINGS + 4 * ASSETS


def test_rejection_reasons_are_computed_without_shuffling_feed(spark, assets):
    raw = feed(spark, "-1", copies=1)
    with usage(spark) as metrics:
        reasons = collect_values(
            cleaning.get_rejected_rows(raw, assets, TELEMETRY), "reasons"
        )
    assert reasons == ["power_out_of_range"] * READINGS + ["unknown_asset"] * 5
    assert metrics.shuffled_rows < 2 * ASSETS
