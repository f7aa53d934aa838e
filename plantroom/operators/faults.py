"""Fault analysis on clean events: frequency, bursts, root causes and pre-fault conditions.

Events are pre-aggregated to one row per asset and second, or per longer time bucket. This bounds the row
count of even the noisiest asset by the time range covered, and avoids a self-join of individual events.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.feeds import FAULT
from plantroom.functions.clock import DAY, HOUR, MINUTE, as_utc, time_bucket
from plantroom.operators.bitmaps import BitmapFilter, has_few_rows
from plantroom.operators.hierarchy import Hierarchy
from plantroom.operators.ordering import with_running_total
from plantroom.operators.relational import lookup
from plantroom.scratch import materialize, session_folder

# An asset needs attention once it has more than this many faults within this many days.
FAULT_LIMIT = 10
FAULT_WINDOW_DAYS = 30

# An inactivity gap of at least this length ends a burst of events.
BURST_GAP_SECONDS = 30 * MINUTE


def filter_faults(events: DataFrame) -> DataFrame:
    """Keep events whose type is exactly ``Fault``."""
    return events.filter(F.col("event_type") == FAULT)


def find_frequent_fault_assets(
    events: DataFrame,
    assets: DataFrame,
    as_of: datetime | None = None,
    days: int = FAULT_WINDOW_DAYS,
    limit: int = FAULT_LIMIT,
) -> DataFrame:
    """Return assets with more than ``limit`` faults since ``days`` before ``as_of`` (default: now).

    Faults without an event id are not counted.
    """
    recent_faults = filter_faults(events).filter(
        F.col("ts") >= as_utc(as_of) - timedelta(days=days)
    )
    counts = recent_faults.groupBy("asset_id").agg(
        F.count("event_id").alias("fault_count")
    )
    over_limit = counts.filter(F.col("fault_count") > limit)
    return over_limit.join(assets, "asset_id").select(
        "asset_id", "asset_name", "asset_type", "fault_count"
    )


def fault_alerts(
    events: DataFrame, days: int = FAULT_WINDOW_DAYS, limit: int = FAULT_LIMIT
) -> DataFrame:
    """Return the first time each asset exceeded ``limit`` faults in a rolling window of ``days``.

    Faults without an event id are not counted.
    """
    # Each fault adds +1 at its timestamp and -1 at the first second it is outside the window.
    deltas = (
        filter_faults(events)
        .filter("event_id IS NOT NULL")
        .selectExpr(
            "asset_id",
            f"stack(2, unix_seconds(ts), 1, unix_seconds(ts) + {days * DAY + 1}, -1) AS (second, change)",
        )
        .groupBy("asset_id", "second")
        .agg(F.sum("change").alias("change"))
    )
    day_bucket = F.floor(F.col("second") / DAY)
    rolling_counts = with_running_total(
        deltas, "in_window", F.col("change"), ["asset_id"], ["second"], [day_bucket]
    )
    return (
        rolling_counts.filter(F.col("in_window") > limit)
        .groupBy("asset_id")
        .agg(
            F.expr("timestamp_seconds(min(second)) AS alert_ts"),
            F.expr("min_by(in_window, second) AS fault_count"),
        )
    )


def compute_manufacturer_reliability(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute fault counts and the mean time between an asset's faults, per asset type and manufacturer."""
    # The intervals between an asset's consecutive faults sum to the time between its first and last fault.
    per_asset = (
        filter_faults(events)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("faults"),
            F.expr("unix_seconds(max(ts)) - unix_seconds(min(ts)) AS span"),
        )
    )
    return (
        assets.join(per_asset, "asset_id", "left")
        .groupBy("asset_type", "manufacturer")
        .agg(
            F.count("*").alias("asset_count"),
            F.count("faults").alias("faulty_assets"),
            F.expr("coalesce(sum(faults), 0) AS fault_count"),
            F.expr(
                f"try_divide(sum(span) / {HOUR}, sum(faults - 1)) AS mean_hours_between_faults"
            ),
        )
    )


def event_bursts(
    events: DataFrame,
    known: DataFrame | None = None,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each asset's events into bursts separated by gaps of at least ``gap_seconds``.

    ``known`` holds bursts previously computed from other events; new events may extend or merge them.
    """
    intervals = events.selectExpr(
        "asset_id",
        "ts AS start_ts",
        "ts AS end_ts",
        "1L AS event_count",
        f"bigint(event_type <=> '{FAULT}') AS fault_count",
    )
    if known is not None:
        intervals = intervals.union(known.select(*intervals.columns))
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("event_count").alias("event_count"),
        F.sum("fault_count").alias("fault_count"),
    ]
    buckets = intervals.groupBy(
        "asset_id", time_bucket(gap_seconds, "start_ts").alias("slot")
    ).agg(*agg_exprs)
    asset_window = Window.partitionBy("asset_id").orderBy("slot")
    previous_end = F.max(F.unix_seconds("end_ts")).over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.count_if(
        F.unix_seconds("start_ts") - previous_end >= gap_seconds
    ).over(asset_window)
    return (
        buckets.withColumn("burst_no", gap_count)
        .groupBy("asset_id", "burst_no")
        .agg(*agg_exprs)
        .drop("burst_no")
    )


def find_fault_root_causes(
    events: DataFrame, hierarchy: Hierarchy, seconds: int = 15 * MINUTE
) -> DataFrame:
    """Match each fault to the furthest upstream fault in an inclusive lookback window of ``seconds``.

    The cause columns are null if there is no match. If the upstream asset has several faults in the
    window, the earliest is the cause, with ties broken by load order.
    """
    faults = _materialize_fault_times(events, seconds)
    fault_times = faults.groupBy("asset_id", "slot", "second").agg(
        F.min("ingest_seq").alias("first_seq")
    )
    # A lookback window can start in the previous bucket, so each list covers at most two buckets of seconds.
    faults_by_bucket = (
        fault_times.selectExpr(
            "asset_id AS source_id",
            "explode(array(slot, slot + 1)) AS slot",
            "struct(second, first_seq) AS fault",
        )
        .groupBy("source_id", "slot")
        .agg(F.collect_list("fault").alias("faults"))
    )
    faulty_assets = faults.selectExpr("asset_id AS source_id").distinct()
    candidates = lookup(
        fault_times,
        lookup(hierarchy.upstream(faults), faulty_assets, ["source_id"], "left_semi"),
        ["asset_id"],
    )
    earliest_fault_sql = f"array_min(filter(faults, fault -> fault.second >= second - {seconds} AND fault.second <= second))"
    causes = (
        lookup(candidates, faults_by_bucket, ["source_id", "slot"])
        .withColumn("cause_seq", F.expr(f"{earliest_fault_sql}.first_seq"))
        .filter("cause_seq IS NOT NULL")
        .groupBy("asset_id", "second")
        .agg(
            F.max_by("cause_seq", "depth").alias("cause_seq"),
            F.max_by("source_id", "depth").alias("cause_asset_id"),
            F.max("depth").alias("cause_depth"),
        )
    )
    return lookup(faults, causes, ["asset_id", "second"], "left").drop("second", "slot")


def compute_conditions_before_faults(
    events: DataFrame, readings: DataFrame, seconds: int = HOUR
) -> DataFrame:
    """For each fault, return the asset's average readings over the preceding ``seconds`` and its last reading time."""
    faults = _materialize_fault_times(events, seconds)
    bucketed_readings = readings.withColumns(
        {"second": F.unix_seconds("ts"), "slot": time_bucket(seconds)}
    )
    with_sums = lookup(
        faults,
        _sum_readings_before_faults(faults, bucketed_readings, seconds),
        ["asset_id", "second"],
    )
    return lookup(
        with_sums,
        _get_last_reading_before_slot(faults, bucketed_readings),
        ["asset_id", "slot"],
    ).selectExpr(
        "ingest_seq",
        "asset_id",
        "ts",
        "coalesce(readings, 0) AS reading_count",
        "try_divide(temperature, readings) AS avg_temperature",
        "try_divide(vibration, vibrations) AS avg_vibration",
        "try_divide(power, readings) AS avg_power",
        "greatest(last_in_window, last_before_slot) AS last_reading_ts",
    )


def _materialize_fault_times(events: DataFrame, bucket_seconds: int) -> DataFrame:
    faults = filter_faults(events).select("ingest_seq", "asset_id", "ts")
    return materialize(
        faults.withColumns(
            {"second": F.unix_seconds("ts"), "slot": time_bucket(bucket_seconds)}
        )
    )


def _sum_readings_before_faults(
    faults: DataFrame, readings: DataFrame, seconds: int
) -> DataFrame:
    """Sum the readings in the lookback window before each distinct fault time.

    The window is one time bucket long, so it covers the tail of one bucket and the head of the next. A marker
    row at each boundary receives a running sum: backwards from the bucket's end, or forwards from its start.
    """
    boundaries = (
        faults.select("asset_id", "slot", "second")
        .distinct()
        .selectExpr(
            "asset_id",
            "second AS fault_second",
            f"stack(2, slot, second, slot - 1, second - {seconds}) AS (slot, second)",
        )
    )
    agg_exprs = {
        "readings": F.count("*"),
        "temperature": F.sum("temperature"),
        "vibrations": F.count("vibration"),
        "vibration": F.sum("vibration"),
        "power": F.sum("power_consumption"),
    }
    if not has_few_rows(readings):
        # Most readings are not near a fault. Prefilter to avoid shuffling them when the boundaries can't be broadcast.
        bucket_hash = F.xxhash64("asset_id", "slot")
        bucket_filter = BitmapFilter(
            boundaries.select(bucket_hash),
            session_folder(readings.sparkSession, "slots"),
        )
        readings = bucket_filter.catch(readings, bucket_hash)
    per_second = (
        lookup(
            readings,
            boundaries.select("asset_id", "slot"),
            ["asset_id", "slot"],
            "left_semi",
        )
        .groupBy("asset_id", "slot", "second", "ts")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    bucket_window = Window.partitionBy("asset_id", "slot")
    head_window = bucket_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = bucket_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    is_window_end = F.col("second") == F.col("fault_second")
    partial_sums = per_second.unionByName(boundaries, allowMissingColumns=True).select(
        "asset_id",
        "fault_second",
        F.max("ts").over(head_window).alias("last_ts"),
        *(
            F.when(is_window_end, F.sum(name).over(head_window))
            .otherwise(F.sum(name).over(tail_window))
            .alias(name)
            for name in agg_exprs
        ),
    )
    return (
        partial_sums.filter("fault_second IS NOT NULL")
        .groupBy("asset_id", F.col("fault_second").alias("second"))
        .agg(
            F.max("last_ts").alias("last_in_window"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
    )


def _get_last_reading_before_slot(faults: DataFrame, readings: DataFrame) -> DataFrame:
    """For each time bucket with a fault, return the asset's latest reading timestamp from any earlier bucket."""
    reading_buckets = readings.groupBy("asset_id", "slot").agg(
        F.max("ts").alias("last_ts")
    )
    fault_buckets = faults.groupBy("asset_id", "slot").agg(F.count("*").alias("faults"))
    preceding_window = (
        Window.partitionBy("asset_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = reading_buckets.join(fault_buckets, ["asset_id", "slot"], "full")
    with_last_reading = buckets.withColumn(
        "last_before_slot", F.max("last_ts").over(preceding_window)
    )
    return with_last_reading.filter("faults > 0").select(
        "asset_id", "slot", "last_before_slot"
    )
