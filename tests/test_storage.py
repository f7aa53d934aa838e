from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from plantroom.schemas import TableSpec, literal_frame
from plantroom.scratch import shared_folder, temporary_folder
from plantroom.session import settings
from plantroom.sources.layout import PartitionedFact, write_clustered
from plantroom.sources.stored import (
    DatePartitionedTable,
    StagedMergeTable,
    SnapshotTable,
)
from tests.rows import (
    timestamp_at,
    date_at,
    make_reading,
    make_clean_readings,
    collect_rows,
    collect_values,
)

COUNTS_SPEC = TableSpec("date DATE, total BIGINT", "date")


def make_counts_df(spark, *daily_totals):
    return literal_frame(
        spark,
        COUNTS_SPEC.schema,
        [(str(date_at(day)), total) for day, total in daily_totals],
    )


def test_temporary_folder_is_created_under_shared_folder_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.startswith(shared_folder(spark))
        assert Path(folder.removeprefix("file:")).is_dir()
    assert not Path(folder.removeprefix("file:")).exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_replace_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), COUNTS_SPEC.schema)
    snapshot.replace(make_counts_df(spark, (0, 1)))
    with pytest.raises(Exception, match="stopped"):
        snapshot.replace(
            snapshot.read().selectExpr(
                "date", "bigint(raise_error('stopped')) AS total"
            )
        )
    for _ in range(2):
        snapshot.replace(snapshot.read().selectExpr("date", "total + 1 AS total"))
    assert collect_rows(snapshot.read()) == [(date_at(0), 3)]


def test_merge_interrupted_after_staging_resumes_idempotently_and_can_clear_a_partition(
    spark, tmp_path, stop_once
):
    target = StagedMergeTable(spark, f"{tmp_path}/counts", COUNTS_SPEC)
    target.replace(make_counts_df(spark, (0, 1), (1, 10), (2, 100)))
    aggregated_df = target.read([date_at(1), date_at(2)]).selectExpr(
        "max(date) AS date", "sum(total) AS total"
    )
    stop_once(DatePartitionedTable, "replace_partitions")
    with pytest.raises(InterruptedError):
        target.merge(target.resume(), [date_at(1), date_at(2)], aggregated_df)

    assert (target.resume(), target.resume()) == (1, 1)
    assert collect_rows(target.read()) == [(date_at(0), 1), (date_at(2), 110)]


@pytest.mark.parametrize(("grain", "rows_in_period"), [("day", 1), ("month", 2)])
def test_read_prunes_partitions_by_period_and_site(
    spark, tmp_path, grain, rows_in_period
):
    rows = [
        make_reading(timestamp_at(days=day), site_id=site)
        for day in (0, 1, 40)
        for site in ("SITE_N", "a/b ", None)
    ]
    readings_df = make_clean_readings(spark, rows)
    fact = PartitionedFact(spark, str(tmp_path), "fact", readings_df.schema, grain)
    for _ in range(2):
        fact.replace(readings_df)
    assert collect_rows(fact.read().drop("date")) == collect_rows(readings_df)

    pruned_files = [
        *tmp_path.glob("fact/date=2025-04*/*/*.parquet"),
        *tmp_path.glob("fact/*/site_id=SITE_N/*.parquet"),
    ]
    assert pruned_files
    for path in pruned_files:
        path.write_text("made unreadable for the test")
    assert (
        collect_values(fact.read(date_at(1), "a/b "), "site_id")
        == ["a/b "] * rows_in_period
    )


def test_clustered_files_have_non_overlapping_ranges_despite_key_skew(spark, tmp_path):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS asset_id",
        "timestamp_seconds(id) AS ts",
    )
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    with settings(spark, small_files_conf):
        write_clustered(skewed_df, ["asset_id", "ts"], f"{tmp_path}/store")

    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in sorted(tmp_path.glob("store/*.parquet"))
    ]
    asset_stats = [group.column(0).statistics for group in row_groups]
    assert all(group.column(1).statistics.has_min_max for group in row_groups)
    assert all(
        previous.max <= current.min
        for previous, current in zip(asset_stats, asset_stats[1:])
    )
    assert max(group.num_rows for group in row_groups) < 2000
