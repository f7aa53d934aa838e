"""Jobs that union the telemetry and event streams into one query with a single writer and checkpoint."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plantroom.feeds import EVENTS, TELEMETRY, Feed
from plantroom.plans.gold import GoldTables
from plantroom.plans.silver import SilverFeed
from plantroom.plans.warehouse_load import WarehouseLoad
from plantroom.schemas import column_names
from plantroom.sources.warehouse import Warehouse
from plantroom.streaming.job import IncrementJob


class DualStreamJob(IncrementJob):
    """Base class for jobs that process both streams in each micro-batch, regardless of the lag between them."""

    source_schemas = (TELEMETRY.landed_schema, EVENTS.landed_schema)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        telemetry, events = (
            stream.selectExpr("*", f"'{feed.name}' AS feed")
            for stream, feed in zip(streams, (TELEMETRY, EVENTS))
        )
        return super().writer(telemetry.unionByName(events, allowMissingColumns=True))

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        def select_feed(feed: Feed) -> DataFrame:
            return batch_df.filter(f"feed = '{feed.name}'").selectExpr(
                *column_names(feed.landed_schema)
            )

        self.apply_feeds(select_feed(TELEMETRY), select_feed(EVENTS), load_id)

    @abstractmethod
    def apply_feeds(
        self, telemetry: DataFrame, events: DataFrame, load_id: int
    ) -> None:
        """Process a micro-batch like ``apply``, with the raw rows split by feed."""


class SiteMetrics(DualStreamJob):
    """Incrementally updates daily site metrics."""

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        feeds = (SilverFeed(spark, target, feed) for feed in (TELEMETRY, EVENTS))
        self.gold = GoldTables(spark, target, ["agg_site_metrics"], *feeds)
        self._assets = assets

    def apply_feeds(
        self, telemetry: DataFrame, events: DataFrame, load_id: int
    ) -> None:
        self.gold.load(telemetry, events, self._assets, load_id)

    def table(self) -> DataFrame:
        return self.gold.table("agg_site_metrics")


class LiveWarehouse(DualStreamJob):
    """Incrementally updates the fact tables and all aggregates of the warehouse at ``target``.

    Each micro-batch is a separate load. Replays are idempotent because their rows are dropped as duplicates.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark)
        self._load = WarehouseLoad(Warehouse(spark, target))

    def apply_feeds(
        self, telemetry: DataFrame, events: DataFrame, load_id: int
    ) -> None:
        with self._load.ledger.run("stream") as warehouse_load_id:
            self._load.add(telemetry, events, warehouse_load_id)

    def table(self) -> DataFrame:
        return self._load.gold.table("agg_site_metrics")
