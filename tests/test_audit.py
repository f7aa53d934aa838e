import json

import pytest

from plantroom.feeds import ASSETS, EVENTS, TELEMETRY
from plantroom.operators import audit
from tests.rows import (
    asset,
    timestamp_at,
    make_event,
    datetime_at,
    make_reading,
    make_clean_readings,
    make_registry,
    collect_rows,
    table,
    collect_values,
)


def make_feeds(spark, readings):
    return {
        ASSETS: table(
            spark, "raw_assets", [asset("A"), asset("A"), asset(None), asset("")]
        ),
        TELEMETRY: table(spark, "raw_telemetry", readings),
        EVENTS: table(spark, "raw_events", [make_event("e1"), make_event("e1")]),
    }


def test_audit_accepts_padded_asset_ids_that_cleaning_rejects(spark):
    rows = [make_reading(asset_id=asset_id) for asset_id in (" A", "A\t", "a", None)]
    unknown_df = audit.find_unknown_asset_rows(
        table(spark, "raw_telemetry", rows), make_registry(spark)
    )
    assert collect_values(unknown_df, "ingest_seq") == [3, 4]
    assert make_clean_readings(spark, rows).isEmpty()


def test_late_arrivals_are_over_a_day_behind_max_timestamp_including_invalid_rows(
    spark,
):
    rows = [
        make_reading(timestamp_at(days=1), asset_id="ghost"),
        make_reading(timestamp_at()),
        make_reading(timestamp_at(seconds=-1)),
        make_reading("never"),
    ]
    late_df = audit.late_arrivals(table(spark, "raw_telemetry", rows))
    assert collect_rows(late_df, "ingest_seq", "seconds_behind") == [(3, 86401)]


def test_batch_reconciliation_accounts_for_every_row(spark):
    second_batch = {"landed_at": datetime_at(days=2)}
    rows = [
        make_reading(),
        make_reading(power="-1"),
        make_reading(**second_batch),
        make_reading(power="-1", **second_batch),
        make_reading(power="5", **second_batch),
    ]
    assert collect_rows(
        audit.reconcile_batches(
            table(spark, "raw_telemetry", rows), make_registry(spark), TELEMETRY
        )
    ) == [
        (datetime_at(hours=1), 2, 0, 1, 1, 0),
        (datetime_at(days=2), 3, 2, 0, 1, 1),
    ]
