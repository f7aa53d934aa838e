"""Load readings and events into the warehouse. Every load type writes to the same fourteen tables."""

import json
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import ARRIVAL_ORDER, EVENTS, TELEMETRY
from plantroom.files import Location
from plantroom.functions.parsing import STANDARD_TIMESTAMP_FORMAT
from plantroom.operators import star
from plantroom.operators.ordering import with_row_number, sequence_blocks
from plantroom.plans.event_fact import EventChanges, EventFact
from plantroom.plans.gold import GoldTables
from plantroom.plans.ledger import Ledger
from plantroom.plans.silver import SilverFeed
from plantroom.schemas import AGGREGATE_TABLES
from plantroom.scratch import temporary_folder
from plantroom.session import run_concurrently
from plantroom.sources.stored import collect_distinct_dates
from plantroom.sources.warehouse import Warehouse


class WarehouseLoad:
    """Loads a warehouse incrementally. The clean, quarantine and sums tables are stored alongside its tables.

    All sources share the clean tables, so readings are deduplicated across sources. Timestamps must
    match one of the ``time_formats``, which are Spark datetime patterns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        time_formats: Sequence[str] = (STANDARD_TIMESTAMP_FORMAT,),
    ):
        self.warehouse = warehouse
        self._feeds = [
            replace(feed, time_formats=tuple(time_formats))
            for feed in (TELEMETRY, EVENTS)
        ]

    @property
    def ledger(self) -> Ledger:
        """The run history. Its side tables start after the last full refresh."""
        return Ledger(
            self.warehouse.spark, self.warehouse.root.path, self.warehouse.first_load()
        )

    @property
    def gold(self) -> GoldTables:
        """The live aggregate tables with their underlying sums and silver feeds."""
        return self.gold_in(self.warehouse.folder)

    @property
    def readings(self) -> SilverFeed:
        """The silver tables of clean and quarantined readings."""
        return self.gold.readings

    @property
    def events(self) -> SilverFeed:
        """The silver tables of clean and quarantined events."""
        return self.gold.events

    def gold_in(self, folder: Location) -> GoldTables:
        """Return the gold tables in ``folder``, which need not be the live folder yet."""
        spark = self.warehouse.spark
        feeds = (SilverFeed(spark, folder.path, feed) for feed in self._feeds)
        return GoldTables(
            spark,
            folder.path,
            AGGREGATE_TABLES,
            *feeds,
            self.warehouse.daily("fact_event", folder),
        )

    def event_fact_in(self, folder: Location) -> EventFact:
        """Return the ``fact_event`` table in ``folder``, for a warehouse that upserts events."""
        return EventFact(
            self.warehouse.spark,
            folder.path,
            self.warehouse.daily("fact_event", folder),
        )

    def register(self, assets: DataFrame) -> None:
        """Insert the registry's new assets, sites and buildings into the dimension tables."""
        self.warehouse.add_missing("dim_asset", star.dim_asset(assets), ["asset_id"])
        dim_asset = self.warehouse.table("dim_asset")
        location_dims = {
            "dim_site": star.build_dim_site(dim_asset),
            "dim_building": star.build_dim_building(dim_asset),
        }
        insert_tasks = (
            partial(self.warehouse.add_missing, name, df, df.columns)
            for name, df in location_dims.items()
        )
        run_concurrently(self.warehouse.spark, *insert_tasks)

    def add(
        self, telemetry: DataFrame | None, events: DataFrame | None, load_id: int
    ) -> None:
        """Clean a raw load against ``dim_asset``, add new rows to the fact tables and refresh the affected dates.

        Must be called inside a ``ledger`` run. Rerunning a load overwrites its previous output.
        """
        spark = self.warehouse.spark
        gold = self.gold
        assets = self.warehouse.table("dim_asset")
        reading_days, changes = run_concurrently(
            spark,
            lambda: (
                []
                if telemetry is None
                else gold.readings.add(telemetry, assets, load_id)
            ),
            lambda: (
                EventChanges()
                if events is None
                else self._add_events(events, assets, load_id)
            ),
        )
        readings = gold.readings.added_by(load_id)
        run_concurrently(
            spark,
            lambda: reading_days and self._add_readings(readings, load_id),
            lambda: self._update_times(readings, reading_days, changes),
            lambda: gold.refresh(assets, load_id, changes.days),
        )
        self.warehouse.create_missing_tables()

    def _add_events(
        self, raw: DataFrame, assets: DataFrame, load_id: int
    ) -> EventChanges:
        warehouse, silver = self.warehouse, self.events
        if warehouse.merges_events:
            merge_events = partial(
                self.event_fact_in(warehouse.folder).merge, raw, assets, silver.feed
            )
            return run_concurrently(
                warehouse.spark, merge_events, lambda: silver.add(raw, assets, load_id)
            )[0]
        if days := silver.add(raw, assets, load_id):
            warehouse.daily("fact_event").add_load(silver.added_by(load_id), load_id)
        return EventChanges(days)

    def _add_readings(self, readings: DataFrame, load_id: int) -> None:
        """Append readings to both fact tables, continuing the surrogate key sequence of earlier loads without gaps."""
        warehouse = self.warehouse
        row_count, file_row_count, broker_row_count = readings.agg(
            F.count("*"), F.count("file_id"), F.count("message_id")
        ).first()
        key_offset = reserve_keys(warehouse.folder, load_id, row_count)
        with_sort_key = readings.withColumn(
            "place", F.coalesce("message_id", "file_id", "ingest_seq")
        ).drop("reading_id")
        with temporary_folder(warehouse.spark, "keys") as temp_dir:
            if file_row_count or broker_row_count:
                blocks = sequence_blocks("place") + (
                    [F.col("file_id")] if file_row_count else []
                )
                numbered = with_row_number(
                    with_sort_key, "reading_id", [], [*ARRIVAL_ORDER, "place"], blocks
                )
            else:
                numbered = star.with_reading_keys(with_sort_key, temp_dir)
            keyed_readings = numbered.withColumn(
                "reading_id", F.col("reading_id") + key_offset
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.daily("fact_telemetry").add_load(
                    star.fact_telemetry(keyed_readings), load_id
                ),
                lambda: warehouse.daily("fact_energy").add_load(
                    star.fact_energy(keyed_readings), load_id
                ),
            )

    def _update_times(
        self, readings: DataFrame, reading_days: Collection[date], changes: EventChanges
    ) -> None:
        """Rewrite the affected date partitions of ``dim_time``, each of which has at most one row per second."""
        dim_time = self.warehouse.daily("dim_time")
        merge_id = dim_time.resume()
        days = {*reading_days, *changes.days}
        if not days:
            return
        existing_times = dim_time.read(days).selectExpr("time_id AS ts")
        event_times = self.warehouse.daily("fact_event").read(changes.days).select("ts")
        if changes.versions is not None:
            stale_times = changes.versions.select("ts").subtract(event_times.distinct())
            if stale_days := collect_distinct_dates(stale_times, "ts"):
                existing_times = existing_times.subtract(
                    stale_times.subtract(
                        self.readings.clean(stale_days).select("ts").distinct()
                    )
                )
        dim_time.merge(
            merge_id,
            days,
            star.build_dim_time(readings, existing_times.union(event_times)),
        )


def reserve_keys(
    folder: Location, load_id: int, count: int, restart: bool = False
) -> int:
    """Reserve the next ``count`` reading ids for a load and return the last id before that range."""
    state_file = folder / "_reading_keys.json"
    state = json.loads(state_file.read_text() or '{"load_id": -1, "last": 0}')
    key_offset = (
        0 if restart else state["before" if state["load_id"] == load_id else "last"]
    )
    state_file.write_text(
        json.dumps(
            {"load_id": load_id, "before": key_offset, "last": key_offset + count}
        )
    )
    return key_offset
