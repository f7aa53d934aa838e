"""Tests that task count scales with row count to bound task size, even with few shuffle partitions configured."""

import pytest

from plantroom import session
from plantroom.feeds import TELEMETRY
from plantroom.operators import activity, audit, bitmaps, screening, series
from plantroom.session import settings
from tests.rows import timestamp_at, make_reading, collect_rows, table
from tests.usage import usage


@pytest.fixture(autouse=True)
def two_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def readings(spark):
    """Return 20 readings for each of 100 sensors, with null humidity in every other reading."""
    return spark.range(0, 2000, numPartitions=2).selectExpr(
        "id AS ingest_seq",
        "string(id % 100) AS asset_id",
        "'s' || id % 100 AS sensor_id",
        "timestamp_seconds(id DIV 100 * 900) AS ts",
        "if(id DIV 100 % 2 = 0, 50D, NULL) AS humidity",
        *(
            f"4D AS {name}"
            for name in ("temperature", "pressure", "vibration", "power_consumption")
        ),
        "if(id < 500, 'NORMAL', 'STANDBY') AS operating_mode",
    )


def test_fill_missing_values_bounds_task_size(spark, readings):
    with usage(spark) as metrics:
        filled_rows = collect_rows(
            series.fill_missing_values(readings, block_rows=100),
            "humidity",
            "filled_count",
        )
    assert filled_rows == [(50, 0)] * 1000 + [(50, 1)] * 1000
    assert metrics.most_tasks == 20


def test_sensor_series_bounds_task_size_with_one_shuffle(spark, readings):
    points_df = activity.sensor_series(readings, block_rows=100)
    with usage(spark) as metrics:
        assert collect_rows(points_df, "point_no") == [
            (point_no,) for point_no in range(1, 21) for _ in range(100)
        ]
    assert metrics.most_tasks == 20 and metrics.shuffled_rows < 3000


def test_operating_mode_runs_bounds_task_size(spark, readings):
    with usage(spark) as metrics:
        runs = collect_rows(
            series.operating_mode_runs(readings, block_rows=100),
            "run_no",
            "reading_count",
        )
    assert runs == [(1, 5)] * 100 + [(2, 15)] * 100
    assert metrics.most_tasks == 20


def test_time_weighted_energy_bounds_task_size_with_one_shuffle(spark, readings):
    energy_df = series.time_weighted_energy(readings, block_rows=100)
    with usage(spark) as metrics:
        assert (
            collect_rows(energy_df, "covered_hours", "integrated_kwh")
            == [(5, 20)] * 100
        )
    assert metrics.most_tasks == 20 and metrics.shuffled_rows < 3000


@pytest.fixture
def sent_twice(spark, monkeypatch):
    """Return raw telemetry with every reading duplicated, sized to fill 20 tasks."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    return table(
        spark,
        "raw_telemetry",
        [make_reading(timestamp_at(hours=hour)) for hour in range(100)] * 2,
    ).coalesce(2)


def test_hash_counting_bounds_task_size(spark, sent_twice, tmp_path):
    with usage(spark) as metrics:
        duplicate_filter = screening.repeat_sieve(sent_twice, TELEMETRY, str(tmp_path))
    assert (
        duplicate_filter.catch(sent_twice, screening.raw_hash(TELEMETRY)).count() == 200
    )
    assert metrics.most_tasks == 20 and session.shuffle_partitions(spark) == 2


def test_duplicate_candidate_comparison_bounds_task_size(
    spark, sent_twice, tmp_path, monkeypatch
):
    duplicate_filter = screening.repeat_sieve(sent_twice, TELEMETRY, str(tmp_path))
    monkeypatch.setattr(audit, "repeat_sieve", lambda *_: duplicate_filter)
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    with usage(spark) as metrics:
        duplicate_groups_df = audit.find_duplicate_rows(sent_twice, TELEMETRY)
    assert collect_rows(duplicate_groups_df) == [
        (first_seq, first_seq + 100, "A", 1) for first_seq in range(1, 101)
    ]
    assert metrics.most_tasks == 20
