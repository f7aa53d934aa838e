"""Tests that jobs write directly from the clean readings without materializing a full intermediate copy."""

import pyarrow.parquet as pq
import pytest

from plantroom.cli import get_builtin_queries
from plantroom.operators import bitmaps
from tests.rows import make_arrow_table, asset, timestamp_at, make_reading
from tests.usage import usage

NUM_READINGS = 500


@pytest.fixture
def copies_written(spark, tmp_path):
    """Return a function that measures a query's write amplification (rows written per reading, rounded down)."""
    readings = [
        make_reading(timestamp_at(seconds=second)) for second in range(NUM_READINGS)
    ]
    for name, rows in {
        "raw_assets": [asset("A")],
        "raw_telemetry": readings,
        "raw_events": [],
    }.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")

    def measure_write_amplification(query_name: str) -> int:
        with usage(spark) as metrics:
            assert get_builtin_queries()[query_name](spark, str(tmp_path)).collect()
        return metrics.written_rows // NUM_READINGS

    return measure_write_amplification


def test_daily_loads_that_need_no_compaction_write_only_the_two_fact_tables(
    copies_written, monkeypatch
):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    assert copies_written("warehouse_compaction") == 2


def test_partitioned_fact_write_creates_no_intermediate_copies(copies_written):
    assert copies_written("facts_partitioned_write") == 2
