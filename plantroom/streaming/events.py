"""Streaming jobs on the raw event log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import EVENTS
from plantroom.functions.clock import utc_date
from plantroom.operators.faults import (
    BURST_GAP_SECONDS,
    FAULT_WINDOW_DAYS,
    event_bursts,
    fault_alerts,
    filter_faults,
)
from plantroom.operators.relational import lookup
from plantroom.plans.silver import SilverFeed
from plantroom.schemas import TableSpec
from plantroom.sources.stored import (
    DatePartitionedTable,
    StagedMergeTable,
    SnapshotTable,
    collect_distinct_dates,
)
from plantroom.streaming.job import IncrementJob


class FaultAlerts(IncrementJob):
    """Raises one alert per asset when it exceeds ten faults in 30 days. Late faults may move the alert earlier.

    An alert timestamp never moves later, so faults after it are not stored for counting. A micro-batch
    with no remaining faults leaves the alerts table unchanged.
    """

    source_schemas = (EVENTS.landed_schema,)
    _COUNTED = TableSpec(
        "asset_id STRING, ts TIMESTAMP, event_id STRING, event_type STRING",
        "ts",
        ("asset_id",),
    )

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        self.events = SilverFeed(spark, target, EVENTS)
        self._counted = DatePartitionedTable(
            spark, f"{target}/counted_faults", self._COUNTED.by_load
        )
        self._alerts = SnapshotTable(
            spark,
            f"{target}/fault_alerts",
            "asset_id STRING, alert_ts TIMESTAMP, fault_count BIGINT",
        )
        self._assets = assets

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        self.events.add(batch_df, self._assets, load_id)
        faults = lookup(
            filter_faults(self.events.added_by(load_id)),
            self.table(),
            ["asset_id"],
            "left",
        )
        self._counted.add_load(
            faults.filter("event_id IS NOT NULL AND ts > alert_ts IS NOT TRUE"), load_id
        )
        fault_dates = self._counted.days(load_id)
        if not fault_dates:
            return
        # A new fault only affects its own asset's windows, which extend one window length in either direction.
        affected_assets = self._counted.read_load(load_id).select("asset_id").distinct()
        window_length = timedelta(days=FAULT_WINDOW_DAYS)
        scan_dates = [
            day
            for day in self._counted.days()
            if any(abs(day - d) <= window_length for d in fault_dates)
        ]
        new_alerts = fault_alerts(
            lookup(
                self._counted.read(scan_dates),
                affected_assets,
                ["asset_id"],
                "left_semi",
            )
        )
        # Faults are never retracted, so keep the earliest alert and break ties by the highest fault count.
        self._alerts.replace(
            new_alerts.union(self.table())
            .groupBy("asset_id")
            .agg(
                F.min("alert_ts").alias("alert_ts"),
                F.expr(
                    "min_by(fault_count, struct(alert_ts, -fault_count)) AS fault_count"
                ),
            )
        )

    def table(self) -> DataFrame:
        return self._alerts.read()


class EventBursts(IncrementJob):
    """Sessionizes each asset's events into one row per burst. Late events may extend or merge bursts."""

    source_schemas = (EVENTS.landed_schema,)
    # Partition by end date so that an ongoing burst is always in a recent partition.
    _SPEC = TableSpec(
        "asset_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, event_count BIGINT, fault_count BIGINT",
        "end_ts",
    )

    def __init__(self, spark: SparkSession, target: str, assets: DataFrame):
        super().__init__(spark)
        self.events = SilverFeed(spark, target, EVENTS)
        self._bursts = StagedMergeTable(spark, f"{target}/event_bursts", self._SPEC)
        self._assets = assets

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        if self._bursts.resume() == load_id + 1:
            return
        event_dates = self.events.add(batch_df, self._assets, load_id)
        if not event_dates:
            return
        dates = self._days_of_bursts_near(event_dates).union(event_dates)
        self._bursts.merge(
            load_id,
            dates,
            event_bursts(self.events.added_by(load_id), known=self._bursts.read(dates)),
        )

    def table(self) -> DataFrame:
        return self._bursts.read()

    def _days_of_bursts_near(self, event_dates: list[date]) -> set[date]:
        """Return the partition dates of bursts that an event on one of ``event_dates`` could merge into."""
        candidate_dates = [
            day for day in self._bursts.days() if (min(event_dates) - day).days <= 1
        ]
        if not candidate_dates:
            return set()
        min_date = utc_date(
            f"timestamp_seconds(unix_seconds(start_ts) - {BURST_GAP_SECONDS})"
        )
        max_date = utc_date(
            f"timestamp_seconds(unix_seconds(end_ts) + {BURST_GAP_SECONDS})"
        )
        dates_col = F.split(F.lit(",".join(map(str, event_dates))), ",").cast(
            "array<date>"
        )
        bursts = self._bursts.read(candidate_dates).filter(
            F.exists(dates_col, lambda d: d.between(min_date, max_date))
        )
        return collect_distinct_dates(bursts, "end_ts")
