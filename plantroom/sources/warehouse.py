"""Storage for the star schema and its aggregate tables."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.files import Location
from plantroom.schemas import (
    ASSET_HISTORY,
    CURRENT_EVENTS,
    FACT_TABLES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
    literal_frame,
)
from plantroom.session import run_concurrently
from plantroom.sources.stored import (
    DatePartitionedTable,
    StagedMergeTable,
    DoubleBufferedFolder,
    read_table,
)


class EventsAlreadyStored(RuntimeError):
    """Raised when enabling event merging on a warehouse that already contains unmerged events."""


class Warehouse:
    """Fourteen Parquet tables under one root. Facts are partitioned by date and load, and sorted by asset and time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.asset_history = DoubleBufferedFolder(spark, f"{root}/asset_history")
        self._tables = DoubleBufferedFolder(spark, f"{root}/tables")

    @property
    def folder(self) -> Location:
        """The directory containing the live tables."""
        return self._tables.live

    @property
    def merges_events(self) -> bool:
        """Whether ``fact_event`` holds only the latest version of each event ID, rather than every cleaned event."""
        return (self.root / "_merges_events").exists()

    def start_merging_events(self) -> None:
        """Make every load upsert events by ID and quarantine those without one. Call before the first load."""
        if not self.merges_events and self.daily("fact_event").days():
            raise EventsAlreadyStored(
                f"{self.root.path} already holds unmerged events; set up a new warehouse"
            )
        (self.root / "_merges_events").write_text("")

    def first_load(self) -> int:
        """Return the ID of the first load after the last full refresh."""
        return int((self.folder / "_first_load").read_text() or 0)

    def table_names(self) -> list[str]:
        """List the tables that exist."""
        existing_names = self.folder.children()
        return [name for name in WAREHOUSE_TABLES if name in existing_names]

    def location(self, name: str) -> Location:
        """Return a table's live directory."""
        return self.folder / name

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows."""
        location = self.location(name)
        if not location.exists():
            raise FileNotFoundError(
                f"no table {name} in {self.root.path}; set up or load the warehouse first"
            )
        return read_table(location, WAREHOUSE_TABLES[name].schema)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared schema."""
        extra_partition_columns = {"date", "load_id"}.difference(
            WAREHOUSE_TABLES[name].columns
        )
        return self.spark.read.parquet(self.location(name).path).drop(
            *extra_partition_columns
        )

    def daily(self, name: str, folder: Location | None = None) -> DatePartitionedTable:
        """Return a date-partitioned table to update: either an append-only fact table or a ``StagedMergeTable``."""
        path = ((folder or self.folder) / name).path
        spec = WAREHOUSE_TABLES[name]
        if name not in FACT_TABLES or (name == "fact_event" and self.merges_events):
            return StagedMergeTable(self.spark, path, spec)
        return DatePartitionedTable(self.spark, path, spec.by_load)

    def register_views(self) -> None:
        """Register every table as a temp view, including ``current_events`` and ``dim_asset_history`` if they exist.

        Date-partitioned tables also expose ``date``; filtering on it enables partition pruning.
        """
        views = {
            name: (self.location(name), WAREHOUSE_TABLES[name])
            for name in self.table_names()
        }
        if (events_dir := self.root / "current_events").exists():
            views["current_events"] = (events_dir, CURRENT_EVENTS)
        if (history_dir := self.asset_history.live / "versions").exists():
            views["dim_asset_history"] = (history_dir, ASSET_HISTORY)
        for name, (location, spec) in views.items():
            schema = (
                spec.schema
                if spec.dated_by in (None, "date")
                else f"{spec.schema}, date DATE"
            )
            read_table(location, schema).createOrReplaceTempView(name)

    def create_missing_tables(self, names: Iterable[str] = tuple(STAR_TABLES)) -> None:
        """Create any missing star schema tables as empty tables with their declared schemas."""
        run_concurrently(
            self.spark,
            *(
                partial(
                    _create_table_if_missing,
                    self.location(name),
                    WAREHOUSE_TABLES[name],
                )
                for name in names
            ),
        )

    def add_missing(self, name: str, df: DataFrame, join_keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in a dimension table. This is idempotent."""
        location = self.location(name)
        spec = WAREHOUSE_TABLES[name]
        new_df = df.join(
            read_table(location, spec.schema), list(join_keys), "left_anti"
        ).selectExpr(*spec.columns)
        if not (location.exists() and new_df.isEmpty()):
            new_df.hint("rebalance").write.parquet(location.path, mode="append")

    def write_tables(
        self,
        tables: Mapping[str, DataFrame],
        folder: Location | None = None,
        load_id: int = 0,
    ) -> None:
        """Overwrite the given tables, either in place or in the directory yielded by ``rebuilding``."""

        def write_table(name: str, df: DataFrame) -> None:
            spec = WAREHOUSE_TABLES[name]
            location = (folder or self.folder) / name
            if spec.dated_by:
                self.daily(name, folder).replace(
                    df.withColumn("load_id", F.lit(load_id))
                )
            else:
                df.selectExpr(*spec.columns).write.parquet(
                    location.path, mode="overwrite"
                )
            _create_table_if_missing(location, spec)

        run_concurrently(
            self.spark, *(partial(write_table, *table) for table in tables.items())
        )

    @contextmanager
    def rebuilding(self, load_id: int) -> Iterator[Location]:
        """Yield the standby directory for a full refresh. Readers see the old tables until the block succeeds."""
        with self._tables.replacing() as standby:
            yield standby
            (standby / "_first_load").write_text(str(load_id + 1))


def _create_table_if_missing(location: Location, spec: TableSpec) -> None:
    """Write an empty Parquet file with the table's schema if the table has no data files."""
    if not location.children("[^_.]*"):
        literal_frame(location.spark, spec.schema).write.parquet(
            location.path, mode="append"
        )
