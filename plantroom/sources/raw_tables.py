"""DataFrame access to raw feeds archived as Parquet tables."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import ASSETS, EVENTS, FEEDS, TELEMETRY, Feed
from plantroom.operators import cleaning
from plantroom.session import run_concurrently
from plantroom.sources.broker import MESSAGE_SCHEMA
from plantroom.sources.feed_files import write_csv_feed
from plantroom.sources.gateway_files import FILE_SCHEMA

TABLE_SCHEMAS = {
    "raw_assets": f"ingest_seq BIGINT, {ASSETS.raw_schema}",
    "raw_telemetry": TELEMETRY.landed_schema,
    "raw_events": EVENTS.landed_schema,
    "asset_updates": ASSETS.landed_schema,
    "broker_messages": MESSAGE_SCHEMA,
    "landed_files": FILE_SCHEMA,
    "site_directory": "site_id STRING, country STRING, timezone STRING",
}


class RawTables:
    """A directory with one ``<name>.parquet`` file or subdirectory per table in ``TABLE_SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows."""
        return self.table(f"raw_{feed.name}")

    def export_csv(self, folder: str) -> list[str]:
        """Export the asset, telemetry and event feeds as gzipped CSV under ``folder`` and return their paths."""
        paths = {feed: f"{folder}/{feed.name}" for feed in FEEDS}
        export_tasks = (
            partial(write_csv_feed, self.raw(feed), feed, paths[feed], gzipped=True)
            for feed in FEEDS
        )
        run_concurrently(self._spark, *export_tasks)
        return list(paths.values())

    @cached_property
    def assets(self) -> DataFrame:
        """The asset registry."""
        return cleaning.build_asset_registry(self.raw(ASSETS))

    @cached_property
    def readings(self) -> DataFrame:
        """The cleaned telemetry readings."""
        return cleaning.clean_telemetry(self.raw(TELEMETRY), self.assets)

    @cached_property
    def events(self) -> DataFrame:
        """The cleaned events."""
        return cleaning.clean_events(self.raw(EVENTS), self.assets)

    def per_asset(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-asset aggregation to the valid, deduplicated readings, then filter to registered assets."""
        readings = cleaning.get_distinct_valid_rows(self.raw(TELEMETRY), TELEMETRY)
        return cleaning.filter_registered_assets(aggregate_fn(readings), self.assets)
