"""Tests for small-file compaction."""

from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantroom import session
from plantroom.plans.compaction import RowsDiffer, compact_table, get_daily_file_stats
from plantroom.schemas import TableSpec
from plantroom.sources.stored import DatePartitionedTable
from tests.rows import date_at, collect_rows, collect_values


def make_day_rows(spark, day_offset, num_rows):
    return spark.range(num_rows).selectExpr(
        f"DATE '{date_at(day_offset)}' AS date", "xxhash64(id) AS value"
    )


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a table with six identical loads in one date partition and a single load in the next."""
    table = DatePartitionedTable(
        spark,
        f"{tmp_path}/fact",
        TableSpec("date DATE, value BIGINT", "date", ("value",)).by_load,
    )
    table.add_loads(
        make_day_rows(spark, 0, 500).selectExpr(
            "*", "explode(sequence(0, 5)) AS load_id"
        )
    )
    table.add_load(make_day_rows(spark, 1, 1), 6)
    return table


def test_compaction_rewrites_only_fragmented_partitions_once_and_allows_new_loads(
    spark, loaded, tmp_path, stop_once
):
    expected = collect_rows(loaded.read(), "date", "value")
    next_day_files = set(tmp_path.glob(f"fact/date={date_at(1)}/*/*"))
    partition_bytes = max(collect_values(get_daily_file_stats(loaded), "bytes"))
    stop_once(DatePartitionedTable, "rewrite_day")
    with pytest.raises(InterruptedError):
        compact_table(loaded, ceil(partition_bytes / 2))
    compact_table(loaded, ceil(partition_bytes / 2))
    compacted_files = set(tmp_path.glob("fact/*/*/*"))
    compact_table(loaded, ceil(partition_bytes / 2))
    for replayed_load_id in (0, 5):
        loaded.add_load(make_day_rows(spark, 0, 500), replayed_load_id)

    assert set(tmp_path.glob("fact/*/*/*")) == compacted_files > next_day_files
    assert max(collect_values(get_daily_file_stats(loaded), "files")) <= 2
    assert collect_rows(loaded.read(), "date", "value") == expected
    loaded.add_load(make_day_rows(spark, 0, 1), 7)
    assert loaded.read().count() == len(expected) + 1


def test_keeps_original_files_if_compacted_output_is_missing_rows(
    loaded, tmp_path, monkeypatch
):
    original_files = set(tmp_path.glob("fact/*/*/*"))
    original_replace = DatePartitionedTable.replace
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace",
        lambda table, df: original_replace(table, df.distinct()),
    )
    with pytest.raises(RowsDiffer, match=str(date_at(0))):
        compact_table(loaded)
    assert set(tmp_path.glob("fact/*/*/*")) == original_files


def test_compacted_file_is_fully_sorted_using_small_sort_partitions(
    spark, loaded, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *keys):
        max_partition_sizes.append(
            max(
                collect_values(df.groupBy(F.spark_partition_id()).count(), "count"),
                default=0,
            )
        )
        return original_sort(df, *keys)

    def rewrite_with_sort_spy(
        table, *args, original_rewrite=DatePartitionedTable.rewrite_day
    ):
        with monkeypatch.context() as patch:
            patch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
            original_rewrite(table, *args)

    monkeypatch.setattr(session, "TASK_ROWS", 500)
    monkeypatch.setattr(DatePartitionedTable, "rewrite_day", rewrite_with_sort_spy)
    expected = collect_values(loaded.read([date_at(0)]), "value")
    compact_table(loaded)
    (compacted_file,) = tmp_path.glob(f"fact/date={date_at(0)}/*/*.parquet")
    assert pq.ParquetFile(compacted_file).read()["value"].to_pylist() == expected
    assert 0 < max(max_partition_sizes) < 1000
