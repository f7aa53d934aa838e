"""Plain Parquet tables whose updates are safe to interrupt and retry. Each supports one writer at a time."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.files import Location
from plantroom.functions.clock import utc_date
from plantroom.schemas import TableSpec, column_names, literal_frame
from plantroom.session import run_concurrently
from plantroom.sources.layout import write_files, write_partitioned

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(location: Location, schema: str) -> DataFrame:
    """Read a Parquet table with its declared schema, or return an empty DataFrame if it does not exist."""
    if not location.exists():
        return literal_frame(location.spark, schema)
    return (
        location.spark.read.schema(schema)
        .parquet(location.path)
        .selectExpr(*column_names(schema))
    )


def to_utc_date(column: str) -> Column:
    """Convert a timestamp column to its UTC date. The ``date`` column is returned unchanged."""
    return F.col(column) if column == "date" else utc_date(column)


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct UTC dates in ``date`` or in a timestamp column."""
    return {day for (day,) in df.select(to_utc_date(column)).distinct().collect()}


class DoubleBufferedFolder:
    """A blue/green pair of directories: a pointer file names the live one, and writes go to the standby.

    New content may be derived from the live directory. Readers never see a partial write, and an
    interrupted write leaves the live directory unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    @property
    def live(self) -> Location:
        """The directory that readers use."""
        return self._root / self._live_name()

    @contextmanager
    def replacing(self) -> Iterator[Location]:
        """Yield the standby directory to overwrite, and make it live if the block succeeds."""
        standby_name = "green" if self._live_name() == "blue" else "blue"
        yield self._root / standby_name
        (self._root / "_live").write_text(standby_name)

    def _live_name(self) -> str:
        return (self._root / "_live").read_text() or "blue"


class SnapshotTable:
    """A table with about one row per asset that is fully overwritten on every update."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = DoubleBufferedFolder(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return read_table(self._folder.live, self._schema)

    def replace(self, df: DataFrame) -> None:
        """Publish a new snapshot, which may be derived from the current one."""
        with self._folder.replacing() as standby:
            df.selectExpr(*column_names(self._schema)).write.parquet(
                standby.path, mode="overwrite"
            )


class DatePartitionedTable:
    """A table partitioned by UTC date, so that an update only processes the affected dates.

    If the table has a ``load_id`` column, each date is subpartitioned by load. A new load then appends
    to its dates, and rerunning it overwrites only its own earlier output.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.root = Location(spark, path)
        self.spec = spec
        self._folders = ["date", "load_id"] if "load_id" in spec.columns else ["date"]
        self._sealed = self.root / "_sealed_load"

    def days(self, load_id: int | None = None) -> list[date | None]:
        """List the partition dates, optionally for a single load. The null partition is returned as None."""
        partition_names = self.root.children(
            "date=*" if load_id is None else f"date=*/load_id={load_id}"
        )
        partition_values = (name.removeprefix("date=") for name in partition_names)
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing files in other partitions."""
        if days is None:
            return read_table(self.root, self.spec.schema)
        return self._read(
            [self._day(day) for day in set(days).intersection(self.days())]
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows of one load."""
        return self._read(
            [self._day(day) / f"load_id={load_id}" for day in self.days(load_id)]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, keep_others=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, keep_others=True)

    def replace_days(self, days: Iterable[date], df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` and truncate any of ``days`` absent from it. For tables without ``load_id``."""
        spark = self.root.spark
        stale_days = set(days).intersection(self.days())
        _, written_days = run_concurrently(
            spark,
            lambda: self.replace_partitions(df),
            lambda: (
                collect_distinct_dates(df, self.spec.dated_by) if stale_days else ()
            ),
        )
        for empty_day in stale_days.difference(written_days):
            literal_frame(spark, self.spec.schema).drop("date").write.parquet(
                self._day(empty_day).path, mode="overwrite"
            )

    def rewrite_day(
        self,
        day: date | None,
        df: DataFrame,
        max_files: int,
        load_id: int | None = None,
    ) -> None:
        """Overwrite one date partition with at most ``max_files`` files. ``df`` must be materialized elsewhere.

        If the table is partitioned by load, all rows are written under ``load_id``.
        """
        output_df = df.selectExpr(*self.spec.columns).drop("date")
        partition_dir = self._day(day)
        if "load_id" in self._folders:
            if load_id is None:
                raise ValueError(
                    f"{self.root.path} is filed by load, so a rewritten day needs a load id"
                )
            # A partitioned write would sort each file in full, so it is only used to truncate the date partition.
            write_partitioned(output_df.limit(0), ["load_id"], partition_dir.path)
            partition_dir /= f"load_id={load_id}"
        write_files(
            output_df.drop("load_id"),
            partition_dir.path,
            max_files,
            self.spec.sorted_by,
        )

    def add_load(self, df: DataFrame, load_id: int) -> None:
        """Add rows to their date partitions under the given load ID."""
        self.add_loads(df.withColumn("load_id", F.lit(load_id)))

    def add_loads(self, df: DataFrame) -> None:
        """Add rows to their date and ``load_id`` partitions. Sealed loads are already stored and are skipped."""
        sealed_load_id = self._sealed.read_text()
        self.replace_partitions(
            df if sealed_load_id is None else df.filter(f"load_id > {sealed_load_id}")
        )

    def seal(self, load_id: int) -> None:
        """Mark loads up to and including ``load_id`` as final, so their rows may be stored under any sealed load ID."""
        self._sealed.write_text(
            str(max(load_id, int(self._sealed.read_text() or load_id)))
        )

    def _read(self, partitions: list[Location]) -> DataFrame:
        if not partitions:
            return literal_frame(self.root.spark, self.spec.schema)
        reader = self.root.spark.read.schema(self.spec.schema).option(
            "basePath", self.root.path
        )
        return reader.parquet(
            *sorted(partition.path for partition in partitions)
        ).selectExpr(*self.spec.columns)

    def _write(self, df: DataFrame, keep_others: bool) -> None:
        output_df = df.selectExpr(*self.spec.columns).withColumn(
            "date", to_utc_date(self.spec.dated_by)
        )
        skip_shuffle = self.spec.filed_as_read
        write_partitioned(
            output_df,
            self._folders,
            self.root.path,
            self.spec.sorted_by,
            keep_others,
            skip_shuffle,
        )

    def _day(self, day: date | None) -> Location:
        return self.root / f"date={day or _NULL_PARTITION}"


class StagedMergeTable(DatePartitionedTable):
    """A date-partitioned table whose updates are computed from its existing rows.

    Overwriting a partition destroys the input to its own merge, so merged rows are first written to a
    sibling staging directory. A merge interrupted after that point resumes from the staged rows.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec)
        self._stage = Location(spark, f"{self.root.path}.staged")
        self._journal = self.root / "_merge.json"

    def resume(self) -> int:
        """Complete any interrupted merge and return the first unmerged load ID."""
        journal_entry = json.loads(self._journal.read_text() or '{"load_id": -1}')
        if "staged_days" in journal_entry:
            self._apply_stage(journal_entry["load_id"], journal_entry["staged_days"])
        return journal_entry["load_id"] + 1

    def merge(self, load_id: int, days: Iterable[date], df: DataFrame) -> None:
        """Replace the contents of ``days`` with ``df``. Call ``resume`` before reading the merge input."""
        df.selectExpr(*self.spec.columns).write.parquet(
            self._stage.path, mode="overwrite"
        )
        staged_days = sorted(day.isoformat() for day in days)
        self._journal.write_text(
            json.dumps({"load_id": load_id, "staged_days": staged_days})
        )
        self._apply_stage(load_id, staged_days)

    def _apply_stage(self, load_id: int, staged_days: list[str]) -> None:
        self.replace_days(
            map(date.fromisoformat, staged_days),
            read_table(self._stage, self.spec.schema),
        )
        self._journal.write_text(json.dumps({"load_id": load_id}))
