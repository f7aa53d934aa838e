"""File layouts for partition pruning and data skipping: partitioning by period and site, and clustering."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from plantroom.functions.clock import utc_date
from plantroom.session import (
    PARQUET_CODEC,
    TIMESTAMP_PUSHDOWN_CONF,
    SMALL_TASKS_CONF,
    settings,
    estimate_task_count,
)

GRAINS = ("day", "month")

# Matches site IDs that are valid directory names on every file system.
_PORTABLE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z"

# File creation dominates small writes to many partitions, so stop AQE from coalescing tasks on size alone.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def write_partitioned(
    df: DataFrame,
    partition_by: Sequence[str],
    path: str,
    sort_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
    skip_shuffle: bool = False,
) -> None:
    """Overwrite a partitioned table, or only the partitions present in ``df`` if ``dynamic_overwrite`` is set.

    Small partitions get one file each, and large ones are split across tasks according to their size.
    With ``skip_shuffle``, each task writes one file to every partition for which it has rows.
    """
    distributed_df = df if skip_shuffle else df.hint("rebalance", *partition_by)
    sorted_df = distributed_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = sorted_df.write.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    with settings(
        df.sparkSession,
        SMALL_TASKS_CONF
        | TIMESTAMP_PUSHDOWN_CONF
        | ({} if skip_shuffle else _PARALLEL_WRITE_CONF),
    ):
        writer.parquet(
            path,
            mode="overwrite",
            partitionBy=list(partition_by),
            compression=PARQUET_CODEC,
        )


def write_files(
    df: DataFrame, path: str, max_files: int, sort_by: Sequence[str] = ()
) -> None:
    """Overwrite a directory with at most ``max_files`` files of roughly equal size.

    A file may hold more rows than a task can sort in memory, so each task sorts small range partitions in sequence.
    """
    if sort_by:
        num_ranges = max_files * ceil(estimate_task_count(df.count()) / max_files)
        distributed_df = (
            df.repartitionByRange(num_ranges, *sort_by)
            .sortWithinPartitions(*sort_by)
            .coalesce(max_files)
        )
    else:
        distributed_df = df.repartition(max_files) if max_files > 1 else df.coalesce(1)
    with settings(df.sparkSession, SMALL_TASKS_CONF | TIMESTAMP_PUSHDOWN_CONF):
        distributed_df.write.parquet(path, mode="overwrite", compression=PARQUET_CODEC)


def write_clustered(
    df: DataFrame, cluster_by: Sequence[str], path: str, mode: str = "error"
) -> DataFrame:
    """Write the rows globally sorted by ``cluster_by`` and return a DataFrame over the written files.

    Each file and row group covers a narrow key range, so Parquet statistics enable data skipping.
    Ranges are split by size, so a skewed leading key is spread over as many files as needed.
    """
    spark = df.sparkSession
    with settings(spark, TIMESTAMP_PUSHDOWN_CONF):
        df.orderBy(*cluster_by).write.parquet(path, mode=mode)
    return spark.read.schema(df.schema).parquet(path)


class PartitionedFact:
    """A fact table partitioned by UTC day or month, then by ``site_id`` if it has that column.

    A site ID that is not a portable directory name is partitioned by its hash, with the original kept in a data column.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        name: str,
        schema: StructType,
        grain: str = "day",
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
        self._spark = spark
        self._path = f"{target}/{name}"
        self._schema = schema
        self._grain = grain
        self._by_site = "site_id" in schema.names

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Small partitions get one file each and large ones are split across tasks."""
        partition_exprs = {"date": self._period(utc_date())}
        output_df = df.select(*self._schema.names)
        if self._by_site:
            site_id = F.col("site_id")
            output_df = output_df.withColumn(
                "unportable_site_id",
                F.when(~site_id.rlike(_PORTABLE_NAME_PATTERN), site_id),
            )
            partition_exprs["site_id"] = _site_partition_value(site_id)
        write_partitioned(
            output_df.withColumns(partition_exprs), list(partition_exprs), self._path
        )

    def read(self, day: date | None = None, site_id: str | None = None) -> DataFrame:
        """Read the table with ``date`` as the period start, optionally filtered by period and site."""
        storage_schema = (
            StructType(list(self._schema))
            .add("date", DateType())
            .add("unportable_site_id", StringType())
        )
        df = self._spark.read.schema(storage_schema).parquet(self._path)
        if day is not None:
            df = df.filter(F.col("date") == self._period(F.lit(day)))
        if site_id is not None:
            df = df.filter(F.col("site_id") == _site_partition_value(F.lit(site_id)))
        if self._by_site:
            df = df.withColumn("site_id", F.coalesce("unportable_site_id", "site_id"))
        return df.select(*self._schema.names, "date")

    def _period(self, day: Column) -> Column:
        return day if self._grain == "day" else F.trunc(day, "month")


def _site_partition_value(site_id: Column) -> Column:
    return F.when(site_id.rlike(_PORTABLE_NAME_PATTERN), site_id).otherwise(
        F.concat(F.lit("~"), F.sha2(site_id, 256))
    )
