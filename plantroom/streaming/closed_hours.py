"""Hourly energy aggregates that are published once and never restated, for consumers such as billing."""

import json
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantroom.feeds import LANDING_COLUMNS, TELEMETRY
from plantroom.files import Location
from plantroom.functions.clock import DAY, HOUR, time_bucket, truncate_to_utc_hour
from plantroom.functions.energy import READING_HOURS
from plantroom.operators.relational import lookup
from plantroom.plans.silver import SilverFeed
from plantroom.schemas import TableSpec, column_names
from plantroom.scratch import materialize, temporary_folder
from plantroom.session import run_concurrently
from plantroom.sources.stored import DatePartitionedTable
from plantroom.streaming.job import IncrementJob

WATERMARK_DELAY = timedelta(hours=24)

_KEY_DDL = (
    "hour_timestamp TIMESTAMP, site_id STRING, building_id STRING, asset_id STRING"
)
_HOURLY_SUMS_SPEC = TableSpec(
    f"{_KEY_DDL}, readings BIGINT, power DOUBLE", "hour_timestamp", ("hour_timestamp",)
)
_CLOSED_HOURS_SPEC = TableSpec(
    f"{_KEY_DDL}, reading_count BIGINT, avg_power DOUBLE, energy_kwh DOUBLE",
    "hour_timestamp",
)
_LATE_READINGS_SPEC = TableSpec(
    f"{LANDING_COLUMNS}, {TELEMETRY.clean_schema}", "landed_at"
)

# Sentinel watermarks, in epoch seconds, outside the valid timestamp range.
_BEFORE_ALL, _AFTER_ALL = -(1 << 40), 1 << 40
_EPOCH = date(1970, 1, 1)


class ClosedHours(IncrementJob):
    """Appends each asset's hourly window once the watermark passes its end, and routes late readings to a side table.

    After each batch, the watermark is the maximum event time of the cleaned readings so far minus ``delay``. Spark's
    watermark advances once per increment and silently drops late rows. This one advances per batch, so results do not
    depend on how batches are grouped. Batches must arrive complete and in order, so increments have no size limit.
    """

    source_schemas = (TELEMETRY.landed_schema,)
    max_increment_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        assets: DataFrame,
        delay: timedelta = WATERMARK_DELAY,
    ):
        if delay < timedelta(0):
            raise ValueError("the watermark delay must not be negative")
        super().__init__(spark)
        self.readings = SilverFeed(
            spark, target, TELEMETRY, order=("landed_at", "ingest_seq")
        )
        self._sums = DatePartitionedTable(
            spark, f"{target}/hour_sums", _HOURLY_SUMS_SPEC.by_load
        )
        self._closed = DatePartitionedTable(
            spark, f"{target}/closed_hours", _CLOSED_HOURS_SPEC.by_load
        )
        self._late = DatePartitionedTable(
            spark, f"{target}/late_readings", _LATE_READINGS_SPEC.by_load
        )
        self._record = Location(spark, f"{target}/_watermark.json")
        self._assets = assets
        self._delay = ceil(delay.total_seconds())

    def apply(self, increment: DataFrame, load_id: int) -> None:
        self.readings.add(increment, self._assets, load_id)
        new_readings = self.readings.added_by(load_id)
        checkpoint = self._watermarks()
        start_watermark = checkpoint[
            "before" if checkpoint["load_id"] == load_id else "after"
        ]
        with temporary_folder(self.spark, "watermarks") as temp_dir:
            candidate_watermark = (F.unix_seconds(F.max("ts")) - self._delay).alias(
                "reached"
            )
            batches = materialize(
                new_readings.groupBy("landed_at").agg(candidate_watermark),
                f"{temp_dir}/batches",
            )
            watermarked_df = lookup(
                new_readings,
                _compute_batch_watermarks(batches, start_watermark),
                ["landed_at"],
            )
            is_late = (time_bucket(HOUR) + 1) * HOUR <= F.col("watermark")
            end_watermark, *_ = run_concurrently(
                self.spark,
                lambda: batches.agg(
                    F.greatest(F.max("reached"), F.lit(start_watermark))
                ).first()[0],
                lambda: self._late.add_load(watermarked_df.filter(is_late), load_id),
                lambda: self._sums.add_load(
                    _compute_hourly_sums(watermarked_df.filter(~is_late)), load_id
                ),
            )
        self._closed.add_load(
            self._hours_ending(start_watermark, end_watermark), load_id
        )
        self._record.write_text(
            json.dumps(
                {"load_id": load_id, "before": start_watermark, "after": end_watermark}
            )
        )

    def table(self) -> DataFrame:
        return self._closed.read().drop("load_id")

    def open_hours(self) -> DataFrame:
        """Return provisional aggregates for the hourly windows that are still open."""
        return self._hours_ending(self._watermarks()["after"], _AFTER_ALL)

    def late_readings(self) -> DataFrame:
        """Return the cleaned readings whose hourly window was closed by an earlier batch."""
        return self._late.read().drop("load_id")

    def _watermarks(self) -> dict[str, int]:
        """Read the watermarks before and after the latest increment. A replayed increment starts from ``before``."""
        checkpoint_json = self._record.read_text()
        return (
            json.loads(checkpoint_json)
            if checkpoint_json
            else {"load_id": -1, "after": _BEFORE_ALL}
        )

    def _hours_ending(self, start_watermark: int, end_watermark: int) -> DataFrame:
        days = [
            day
            for day in self._sums.days()
            if start_watermark // DAY <= (day - _EPOCH).days <= end_watermark // DAY
        ]
        lower_bound, upper_bound = (
            F.timestamp_seconds(F.lit(end - HOUR))
            for end in (start_watermark + 1, end_watermark)
        )
        sums_df = self._sums.read(days).filter(
            F.col("hour_timestamp").between(lower_bound, upper_bound)
        )
        return sums_df.groupBy(*column_names(_KEY_DDL)).agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("power") / F.sum("readings")).alias("avg_power"),
            (F.sum("power") * READING_HOURS).alias("energy_kwh"),
        )


def _compute_batch_watermarks(batches: DataFrame, start_watermark: int) -> DataFrame:
    """Compute each batch's watermark as the running max of prior batches. The global window sees one row per landing day."""
    preceding_rows = (Window.unboundedPreceding, -1)
    bucketed_df = batches.withColumn("day", time_bucket(DAY, "landed_at"))
    daily_df = bucketed_df.groupBy("day").agg(F.max("reached").alias("reached"))
    day_start_df = daily_df.select(
        "day",
        F.max("reached")
        .over(Window.orderBy("day").rowsBetween(*preceding_rows))
        .alias("morning"),
    )
    intraday_max = F.max("reached").over(
        Window.partitionBy("day").orderBy("landed_at").rowsBetween(*preceding_rows)
    )
    watermark = F.greatest(F.lit(start_watermark), "morning", intraday_max)
    return bucketed_df.join(day_start_df, "day").select(
        "landed_at", watermark.alias("watermark")
    )


def _compute_hourly_sums(readings: DataFrame) -> DataFrame:
    bucketed_df = readings.dropna(subset=["site_id", "building_id"]).withColumn(
        "hour_timestamp", truncate_to_utc_hour()
    )
    agg_exprs = (
        F.count("*").alias("readings"),
        F.sum("power_consumption").alias("power"),
    )
    return bucketed_df.groupBy(*column_names(_KEY_DDL)).agg(*agg_exprs)
