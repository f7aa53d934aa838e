from dataclasses import replace

from plantroom.feeds import TELEMETRY, Range
from plantroom.operators.cleaning import build_asset_registry, clean_rows, rejected_rows
from tests.rows import (
    asset,
    timestamp_at,
    make_event,
    make_clean_events,
    datetime_at,
    make_reading,
    make_clean_readings,
    make_registry,
    collect_rows,
    table,
    collect_values,
)


def test_registry_keeps_first_record_per_asset_including_nulls(spark):
    rows = [
        asset("A", asset_name=""),
        asset("A", asset_name="Later"),
        asset(" A"),
        asset("NULL"),
    ]
    registry_df = build_asset_registry(table(spark, "raw_assets", rows))
    assert collect_rows(registry_df, "asset_id", "asset_name") == [
        (" A", "Unit  A"),
        ("A", None),
    ]


def test_deduplication_compares_measures_numerically_or_as_text_if_unparseable(spark):
    rows = [
        make_reading(humidity="1.0"),
        make_reading(humidity=" +1.00", power="4e0"),
        make_reading(humidity=None),
        make_reading(humidity="N/A"),
        make_reading(humidity="ERR"),
        make_reading(humidity="--"),
        make_reading(humidity="ERR"),
    ]
    assert collect_rows(make_clean_readings(spark, rows), "ingest_seq", "humidity") == [
        (1, 1.0),
        (3, None),
        (5, None),
        (6, None),
    ]


def test_deduplication_keeps_landing_time_of_first_ingested_row(spark):
    rows = [
        make_reading(ingest_seq=9, landed_at=datetime_at(hours=1)),
        make_reading(ingest_seq=2, landed_at=datetime_at(hours=5)),
    ]
    assert collect_rows(
        make_clean_readings(spark, rows), "ingest_seq", "landed_at"
    ) == [(2, datetime_at(hours=5))]


def test_range_bounds_are_inclusive(spark):
    rows = [
        make_reading(temperature=text) for text in ("-50", "100", "100.01", None, "bad")
    ]
    rows += [make_reading(power=text) for text in ("0", "2000", "-0.01", "NaN")]
    assert collect_values(make_clean_readings(spark, rows), "ingest_seq") == [
        1,
        2,
        6,
        7,
    ]


def test_validation_ranges_are_configurable(spark):
    feed = replace(
        TELEMETRY, ranges=(Range("humidity", 0, 60, "humidity", "humidity"),)
    )
    raw_df = table(
        spark,
        "raw_telemetry",
        [make_reading(temperature="500"), make_reading(humidity="61")],
    )
    assert collect_rows(
        clean_rows(raw_df, make_registry(spark), feed), "ingest_seq", "temperature"
    ) == [(1, 500.0)]
    assert collect_values(
        rejected_rows(raw_df, make_registry(spark), feed), "reasons"
    ) == ["humidity_out_of_range"]


def test_event_validation_checks_only_asset_and_timestamp(spark):
    rows = [
        make_event("e1", message="first"),
        make_event("e1", message="second"),
        make_event("e1", message="first"),
        make_event(None, event_type="whatever"),
        make_event("e2", asset_id="a"),
        make_event("e3", ts="2025"),
        make_event("e4", ts=timestamp_at(days=-400)),
    ]
    assert collect_values(make_clean_events(spark, rows), "ingest_seq") == [1, 2, 4, 7]


def test_rejected_rows_are_deduplicated_and_keep_raw_values_and_all_reasons(spark):
    invalid_fields = {
        "ts": "NA",
        "asset_id": "A\t",
        "temperature": "1e3",
        "power": "off",
    }
    rows = [
        make_reading(),
        make_reading(**invalid_fields),
        make_reading(**{**invalid_fields, "temperature": "1000", "ts": None}),
    ]
    rejected_df = rejected_rows(
        table(spark, "raw_telemetry", rows), make_registry(spark), TELEMETRY
    )
    assert collect_rows(rejected_df, "ingest_seq", "ts", "temperature", "reasons") == [
        (
            2,
            "NA",
            "1e3",
            "unknown_asset,invalid_time,temperature_out_of_range,power_unreadable",
        )
    ]
