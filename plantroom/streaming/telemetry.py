"""Streaming jobs on raw telemetry."""

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import EVENTS, TELEMETRY
from plantroom.operators.activity import get_latest_readings, get_reporting_status
from plantroom.operators.audit import (
    find_late_rows_in_batch,
    get_max_timestamp_per_batch,
)
from plantroom.operators.cleaning import filter_registered_assets, get_valid_rows
from plantroom.plans.gold import GoldTables
from plantroom.plans.silver import SilverFeed
from plantroom.schemas import TableSpec
from plantroom.scratch import materialize, temporary_folder
from plantroom.sources.stored import (
    DatePartitionedTable,
    SnapshotTable,
    collect_distinct_dates,
)
from plantroom.streaming.job import IncrementJob


class CleanReadings(IncrementJob):
    """Appends deduplicated readings to the clean table and quarantines rejected ones."""

    source_schemas = (TELEMETRY.landed_schema,)

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        self.readings = SilverFeed(spark, target, TELEMETRY)
        self._assets = assets

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        self.readings.add(batch_df, self._assets, load_id)

    def table(self) -> DataFrame:
        return self.readings.clean().selectExpr(*TELEMETRY.fields)


class HourlyEnergy(IncrementJob):
    """Maintains hourly power and energy per asset. Late readings update their hour, with no lateness limit."""

    source_schemas = (TELEMETRY.landed_schema,)

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        feeds = (SilverFeed(spark, target, feed) for feed in (TELEMETRY, EVENTS))
        self.gold = GoldTables(spark, target, ["agg_hourly_energy"], *feeds)
        self._assets = assets

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        self.gold.load(batch_df, None, self._assets, load_id)

    def table(self) -> DataFrame:
        return self.gold.table("agg_hourly_energy")


class LateArrivals(IncrementJob):
    """Records readings that are more than a day older than the latest reading in their ingestion batch.

    An ingestion batch must not be split, so micro-batches have no size limit. Redelivered batches add no rows.
    """

    source_schemas = (TELEMETRY.landed_schema,)
    max_increment_bytes = None
    _SCHEMA = "ingest_seq BIGINT, landed_at TIMESTAMP, asset_id STRING, ts TIMESTAMP, batch_newest_ts TIMESTAMP"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark)
        spec = TableSpec(f"{self._SCHEMA}, load_id BIGINT", "landed_at")
        self._late = DatePartitionedTable(spark, f"{target}/late_arrivals", spec)

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        with temporary_folder(self.spark, "late") as temp_dir:
            max_ts = materialize(
                get_max_timestamp_per_batch(batch_df), f"{temp_dir}/newest"
            )
            existing = self._late.read(
                collect_distinct_dates(max_ts, "landed_at")
            ).filter(f"load_id < {load_id}")
            self._late.add_load(
                find_late_rows_in_batch(batch_df, max_ts).exceptAll(
                    existing.drop("load_id")
                ),
                load_id,
            )

    def table(self) -> DataFrame:
        return self._late.read().drop("load_id")


class AssetStatus(IncrementJob):
    """Maintains a snapshot of each asset's latest reading and reporting status.

    The snapshot also serves as the job's state. Each micro-batch recomputes the status of all assets,
    so an asset can be marked silent even when it has no new readings.
    """

    source_schemas = (TELEMETRY.landed_schema,)
    _SCHEMA = "asset_id STRING, status STRING, last_reported_time TIMESTAMP, temperature DOUBLE, power_consumption DOUBLE"

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        self._board = SnapshotTable(spark, f"{target}/asset_status", self._SCHEMA)
        self._assets = assets

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        state = (
            self.table()
            .filter("last_reported_time IS NOT NULL")
            .withColumnRenamed("last_reported_time", "ts")
        )
        latest = get_latest_readings(
            get_valid_rows(batch_df, TELEMETRY).unionByName(
                state, allowMissingColumns=True
            )
        )
        readings = filter_registered_assets(latest, self._assets).withColumnRenamed(
            "ts", "last_reported_time"
        )
        with temporary_folder(self.spark, "status") as temp_dir:
            self._board.replace(
                get_reporting_status(
                    materialize(readings, f"{temp_dir}/reports"), self._assets
                )
            )

    def table(self) -> DataFrame:
        return self._board.read()
