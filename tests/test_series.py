from random import Random

import pyarrow as pa
import pytest

from plantroom.operators import series
from plantroom.operators.ordering import with_load_order_number, with_time_blocks
from plantroom.scratch import materialize
from tests.rows import (
    timestamp_at,
    date_at,
    datetime_at,
    make_reading,
    make_clean_readings,
    collect_rows,
    collect_values,
)

parametrize_block_seconds = pytest.mark.parametrize("block_seconds", [1, 1000, 10**7])


def test_row_numbers_are_consecutive_for_sparse_ingest_seq(spark):
    rng = Random(1)
    ingest_seqs = {-(2**63), 2**63 - 1, -1, 0} | {
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(5)
    }
    numbered = with_load_order_number(
        spark.createDataFrame(pa.table({"ingest_seq": list(ingest_seqs)})), "number"
    )
    assert collect_rows(numbered) == [
        (seq, row_number) for row_number, seq in enumerate(sorted(ingest_seqs), start=1)
    ]


def test_reporting_gap_threshold_is_one_and_a_half_intervals(spark):
    rows = [
        make_reading(timestamp_at(seconds=second)) for second in (0, 1349, 2699, 4949)
    ] + [make_reading(timestamp_at(days=5), sensor_id=None)]
    gaps = series.find_reporting_gaps(make_clean_readings(spark, rows[::-1]))
    assert collect_rows(gaps, "gap_start", "gap_seconds", "missed_readings") == [
        (datetime_at(seconds=1349), 1350, 1),
        (datetime_at(seconds=2699), 2250, 2),
    ]


@parametrize_block_seconds
def test_forward_fill_uses_only_measured_values_from_last_hour(spark, block_seconds):
    rows = [
        make_reading(timestamp_at(), humidity=None),
        make_reading(timestamp_at(), humidity="41"),
        make_reading(timestamp_at(minutes=30), humidity=None, pressure=None),
        make_reading(timestamp_at(hours=1), humidity="ERR"),
        make_reading(timestamp_at(hours=1, seconds=1), humidity=None),
        make_reading(timestamp_at(), sensor_id=None),
        make_reading(timestamp_at(minutes=1), sensor_id=None, humidity=None),
    ]
    filled = series.fill_missing_values(
        make_clean_readings(spark, rows), block_seconds=block_seconds
    )
    assert collect_rows(filled, "ingest_seq", "humidity", "filled_count") == [
        (1, None, 0),
        (2, 41, 0),
        (3, 41, 2),
        (4, 41, 1),
        (5, None, 0),
        (6, 50, 0),
        (7, None, 0),
    ]


@parametrize_block_seconds
def test_mode_runs_span_midnight_reporting_gaps_and_null_modes(spark, block_seconds):
    mode_by_minute = {
        -15: "NORMAL",
        0: None,
        1: "NORMAL",
        2: "STANDBY",
        5000: "STANDBY",
        5001: "NORMAL",
    }
    rows = [
        make_reading(timestamp_at(minutes=minute), operating_mode=mode)
        for minute, mode in mode_by_minute.items()
    ]
    runs = series.operating_mode_runs(
        make_clean_readings(spark, rows), block_seconds=block_seconds
    )
    assert collect_rows(runs.drop("asset_id", "sensor_id")) == [
        (1, "NORMAL", datetime_at(minutes=-15), datetime_at(minutes=1), 2, 2),
        (2, "STANDBY", datetime_at(minutes=2), datetime_at(minutes=5000), 2, 2),
        (3, "NORMAL", datetime_at(minutes=5001), datetime_at(minutes=5001), 1, 1),
    ]


@parametrize_block_seconds
def test_reading_duration_is_time_to_next_reading_capped_at_one_hour(
    spark, block_seconds
):
    rows = [
        make_reading(timestamp_at(minutes=-10), "1000"),
        make_reading(timestamp_at(minutes=-10), "8"),
        make_reading(timestamp_at(minutes=20), "4"),
        make_reading(timestamp_at(hours=9), "40"),
    ]
    energy = series.time_weighted_energy(
        make_clean_readings(spark, rows), block_seconds=block_seconds
    )
    assert collect_rows(energy) == [
        ("A", date_at(-1), 0.5, 4, 252),
        ("A", date_at(0), 1.25, 14, 11),
    ]


@pytest.fixture(scope="module")
def flooded(spark):
    """Build skewed readings: 20 sensors at the usual interval, plus one hot sensor.

    The hot sensor emits a third of all rows within one minute, half of them in the same second.
    """
    return materialize(
        spark.range(6000).selectExpr(
            "id AS ingest_seq",
            "'A' AS asset_id",
            "if(id % 3 = 0, 'hot', string(id % 20)) AS sensor_id",
            "timestamp_seconds(if(id % 3 > 0, id DIV 20 * 900, if(id % 2 = 0, 7, id % 59))) AS ts",
            *(
                f"double(nullif(id % 7, 0)) AS {column}"
                for column in ("humidity", "pressure", "vibration")
            ),
            "double(id % 5) AS power_consumption",
            "if(id % 11 < 8, 'NORMAL', 'STANDBY') AS operating_mode",
        )
    )


def test_time_block_size_and_count_stay_bounded_under_skew(flooded):
    blocks = (
        with_time_blocks(flooded, ["sensor_id"], max_rows=250)
        .groupBy("sensor_id", "block")
        .count()
    )
    block_sizes = collect_values(blocks, "count")
    assert max(block_sizes) <= 250 and len(block_sizes) < 0.05 * sum(block_sizes)


@pytest.mark.parametrize(
    "operator",
    [
        series.fill_missing_values,
        series.operating_mode_runs,
        series.time_weighted_energy,
    ],
)
def test_splitting_skewed_series_into_blocks_preserves_results(flooded, operator):
    assert collect_rows(operator(flooded, block_rows=250)) == collect_rows(
        operator(flooded)
    )
