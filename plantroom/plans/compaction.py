"""Maintenance job that compacts the small files in each date partition without changing the data."""

import json
from datetime import date
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.functions.clock import utc_date
from plantroom.functions.energy import energy_kwh
from plantroom.plans.warehouse_load import WarehouseLoad
from plantroom.schemas import FACT_TABLES, conform_to_schema, literal_frame
from plantroom.scratch import materialize
from plantroom.session import run_concurrently
from plantroom.sources.stored import DatePartitionedTable, to_utc_date
from plantroom.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20

_PARTITION_PATH_PATTERN = r"/date=([^/]+)/(?:load_id=(-?\d+)/)?[^/]+\z"


class RowsDiffer(RuntimeError):
    """Raised when a rewritten partition does not match the original. The original data is preserved."""


def compact_warehouse(
    spark: SparkSession, target: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact, clean, quarantine and sums tables. If interrupted, rerun before starting any load.

    Returns ``files_before``, ``bytes_before`` and ``files_after`` for each fact's ``table_name`` and ``date``.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    warehouse = Warehouse(spark, target)
    loader = WarehouseLoad(warehouse)
    facts = {name: warehouse.daily(name) for name in FACT_TABLES}
    silver_tables = (
        table
        for silver in (loader.readings, loader.events)
        for table in (silver.table, silver.quarantine)
    )
    tables = [*facts.values(), *silver_tables, loader.gold.sums]

    def get_fact_file_stats() -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                get_daily_file_stats(facts[name]).withColumn("table_name", F.lit(name))
                for name in facts
            ),
        )

    with loader.ledger.run("compact"):
        before = materialize(
            get_fact_file_stats().withColumnsRenamed(
                {"files": "files_before", "bytes": "bytes_before"}
            )
        )
        run_concurrently(
            spark, *(partial(compact_table, table, target_bytes) for table in tables)
        )
    after = get_fact_file_stats().selectExpr(
        "table_name", "date", "files AS files_after"
    )
    return before.drop("last_load").join(after, ["table_name", "date"])


def compact_table(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite fragmented date partitions. Must not run while a load is in progress.

    A partition is fragmented if it has more files than it would need at half the target file size.
    These partitions are copied to a staging table and verified before any old file is deleted. The staged
    copy is kept until the new files are also verified, so the next call can resume an interrupted one.
    Compacted files can shrink enough to count as fragmented again, so this repeats until no partition does.
    """
    spark = table.root.spark
    journal = table.root / "_compaction.json"
    staging = DatePartitionedTable(spark, f"{table.root.path}.compacted", table.spec)

    def rewrite_partition(
        day: date | None, num_files: int, last_load_id: int | None
    ) -> None:
        table.rewrite_day(day, staging.read([day]), num_files, last_load_id)

    while plan := json.loads(
        journal.read_text() or "[]"
    ) or _stage_fragmented_partitions(table, staging, target_bytes):
        journal.write_text(json.dumps(plan))
        layout_by_day = {
            day and date.fromisoformat(day): layout for day, *layout in plan
        }
        if "load_id" in table.spec.columns:
            table.seal(max(last_load_id for _, last_load_id in layout_by_day.values()))
        run_concurrently(
            spark,
            *(
                partial(rewrite_partition, day, *layout)
                for day, layout in layout_by_day.items()
            ),
        )
        _verify_partition_checksums(table, staging, list(layout_by_day))
        journal.write_text("[]")
        staging.replace(staging.read([]))


def get_daily_file_stats(table: DatePartitionedTable) -> DataFrame:
    """Return the data file count (``files``), ``bytes`` and ``last_load`` per ``date`` without opening any file."""
    spark = table.root.spark
    if not table.days():
        return literal_frame(
            spark, "date DATE, files BIGINT, bytes BIGINT, last_load BIGINT"
        )
    files = spark.read.load(
        table.root.path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    day, load_id = (
        F.regexp_extract("path", _PARTITION_PATH_PATTERN, group) for group in (1, 2)
    )
    return (
        files.filter(day != "")
        .select(
            day.try_cast("date").alias("date"),
            load_id.try_cast("long").alias("load_id"),
            "length",
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("load_id").alias("last_load"),
        )
    )


def get_daily_fact_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count and timestamp range per fact table and day, plus total energy for ``fact_energy``."""

    def read_fact(name: str) -> DataFrame:
        df = conform_to_schema(
            warehouse.table(name), "ts TIMESTAMP, power_consumption DOUBLE"
        )
        return df.withColumns({"table_name": F.lit(name), "date": utc_date()})

    ts_bounds = (F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    grouped = reduce(DataFrame.union, map(read_fact, FACT_TABLES)).groupBy(
        "table_name", "date"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), *ts_bounds, energy_kwh().alias("energy_kwh")
    )


def _stage_fragmented_partitions(
    table: DatePartitionedTable, staging: DatePartitionedTable, target_bytes: int
) -> list[tuple]:
    """Copy fragmented partitions to staging and return the date, target file count and last load id of each."""
    fragmented = (
        get_daily_file_stats(table)
        .filter(f"files > ceil(2 * bytes / {target_bytes})")
        .collect()
    )
    if days := [row.date for row in fragmented]:
        staging.replace(table.read(days).withColumn("load_id", F.lit(0)))
        _verify_partition_checksums(staging, table, days)
    return [
        (row.date and str(row.date), ceil(row.bytes / target_bytes), row.last_load)
        for row in fragmented
    ]


def _verify_partition_checksums(
    copy: DatePartitionedTable, original: DatePartitionedTable, days: list[date | None]
) -> None:
    """Raise if a partition's row count or sum of row hashes differs. Duplicate rows all contribute to the sum."""
    columns = [name for name in original.spec.columns if name != "load_id"]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)")

    def compute_checksums(table: DatePartitionedTable) -> set[tuple]:
        by_day = table.read(days).groupBy(to_utc_date(table.spec.dated_by))
        return set(map(tuple, by_day.agg(F.count("*"), F.sum(row_hash)).collect()))

    actual, expected = run_concurrently(
        copy.root.spark,
        partial(compute_checksums, copy),
        partial(compute_checksums, original),
    )
    if mismatched_days := sorted({str(day) for day, *_ in actual ^ expected}):
        raise RowsDiffer(
            f"{copy.root.path} differs from {original.root.path} on {', '.join(mismatched_days)}"
        )
