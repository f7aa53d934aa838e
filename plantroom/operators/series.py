"""Per-sensor time series operators.

A sensor is identified by an asset id and a non-null sensor id, and its clean readings are ordered by time
and then by ``ingest_seq``. No operator sorts a sensor's whole series in one task: rows are processed per
time block, and only block summaries are combined. A block spans ``block_seconds``, or less where a sensor
has more than ``block_rows`` in it, and the partition count is chosen so each task sorts about that many rows.
These settings affect only task balance, never the result.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.feeds import TELEMETRY
from plantroom.functions.clock import DAY, HOUR, seconds_between, time_bucket, utc_date
from plantroom.functions.energy import READING_SECONDS, energy_kwh
from plantroom.operators.ordering import (
    BLOCK_ROWS,
    forward_fill,
    repartition_by_keys,
    plan_time_blocks,
)
from plantroom.scratch import materialize

_SENSOR_KEYS = ("asset_id", "sensor_id")
_ORDER_COLUMNS = ("ts", "ingest_seq")


def find_reporting_gaps(
    readings: DataFrame, cadence_seconds: int = READING_SECONDS
) -> DataFrame:
    """Find the gaps between a sensor's readings in which at least one expected reading is missing."""
    min_gap_seconds = math.ceil(1.5 * cadence_seconds)
    # No gap fits inside a bucket this short, so only each bucket's first and last timestamps matter.
    buckets = (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy(*_SENSOR_KEYS, time_bucket(min_gap_seconds).alias("slot"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy(*_SENSOR_KEYS).orderBy("slot")
    )
    return (
        buckets.select(*_SENSOR_KEYS, previous_ts.alias("gap_start"), "gap_end")
        .withColumn(
            "gap_seconds", seconds_between("gap_start", "gap_end").cast("bigint")
        )
        .filter(F.col("gap_seconds") >= min_gap_seconds)
        .withColumn(
            "missed_readings",
            F.expr(f"floor(gap_seconds / {cadence_seconds} + 0.5) - 1"),
        )
    )


def fill_missing_values(
    readings: DataFrame,
    max_age_seconds: int = HOUR,
    block_seconds: int = DAY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Forward-fill null humidity, pressure and vibration per sensor from values at most ``max_age_seconds`` old.

    Only measured values are propagated, never filled ones. ``filled_count`` is the number of values filled in a row.
    """
    measures = TELEMETRY.optional_measures
    # Readings without a sensor pass through under an empty key, and are neither filled nor used to fill others.
    df = readings.selectExpr(
        "ingest_seq",
        *_SENSOR_KEYS,
        "ts",
        *measures,
        "coalesce(sensor_id, '') AS channel",
    )
    measurement_exprs = {
        f"last_{name}": F.expr(
            f"if(sensor_id IS NULL OR {name} IS NULL, NULL, struct(ts, {name} AS value))"
        )
        for name in measures
    }
    channel_keys = ["asset_id", "channel"]
    with_blocks, num_partitions = plan_time_blocks(
        df, channel_keys, block_seconds, block_rows
    )
    forward_filled = forward_fill(
        with_blocks,
        measurement_exprs,
        channel_keys,
        _ORDER_COLUMNS,
        F.col("block"),
        num_partitions,
    )

    def build_fill_sql(name: str) -> str:
        is_recent = (
            f"unix_seconds(ts) - unix_seconds(last_{name}.ts) <= {max_age_seconds}"
        )
        return f"coalesce({name}, if(sensor_id IS NOT NULL AND {is_recent}, last_{name}.value, NULL))"

    filled_count_sql = " + ".join(
        f"int({name} IS NULL AND {build_fill_sql(name)} IS NOT NULL)"
        for name in measures
    )
    return forward_filled.selectExpr(
        "ingest_seq",
        *_SENSOR_KEYS,
        "ts",
        *(f"{build_fill_sql(name)} AS {name}" for name in measures),
        f"{filled_count_sql} AS filled_count",
    )


def operating_mode_runs(
    readings: DataFrame, block_seconds: int = DAY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each sensor's runs of consecutive readings in one operating mode, numbered from 1, with their energy.

    Null modes, day boundaries and reporting gaps do not end a run.
    """
    block_keys = [*_SENSOR_KEYS, "block"]
    readings_with_mode = readings.filter(
        "sensor_id IS NOT NULL AND operating_mode IS NOT NULL"
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*_ORDER_COLUMNS)
    mode_changed = ~F.col("operating_mode").eqNullSafe(
        F.lag("operating_mode").over(block_window)
    )
    with_blocks, num_partitions = plan_time_blocks(
        readings_with_mode, _SENSOR_KEYS, block_seconds, block_rows
    )
    segments = materialize(
        repartition_by_keys(with_blocks, block_keys, num_partitions)
        .withColumn(
            "piece_no",
            F.count_if(mode_changed).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*block_keys, "piece_no", "operating_mode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("reading_count"),
            energy_kwh().alias("energy_kwh"),
        )
    )

    # A block's first segment continues the previous block's last run if their modes match.
    sensor_window = Window.partitionBy(*_SENSOR_KEYS).orderBy("block")
    continues_run = (
        F.col("first_mode")
        .eqNullSafe(F.lag("last_mode").over(sensor_window))
        .cast("int")
    )
    offsets = (
        segments.groupBy(*block_keys)
        .agg(
            F.count("*").alias("pieces"),
            F.min_by("operating_mode", "piece_no").alias("first_mode"),
            F.max_by("operating_mode", "piece_no").alias("last_mode"),
        )
        .select(
            *block_keys,
            (
                F.sum(F.col("pieces") - continues_run).over(sensor_window)
                - F.col("pieces")
            ).alias("offset"),
        )
    )
    return (
        segments.join(offsets, block_keys)
        .groupBy(*_SENSOR_KEYS, F.expr("offset + piece_no AS run_no"), "operating_mode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("energy_kwh").alias("energy_kwh"),
        )
    )


def time_weighted_energy(
    readings: DataFrame,
    max_seconds: int = HOUR,
    block_seconds: int = DAY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute each asset's daily energy from actual reading intervals, alongside the nominal 15-minute estimate.

    A reading's interval runs until the sensor's next reading, capped at ``max_seconds``. A sensor's last
    reading covers 15 minutes. The whole interval is attributed to the date of the reading.
    """
    block_keys = [*_SENSOR_KEYS, "date", "block"]
    with_blocks, num_partitions = plan_time_blocks(
        readings.filter("sensor_id IS NOT NULL"),
        _SENSOR_KEYS,
        block_seconds,
        block_rows,
    )
    with_blocks = repartition_by_keys(
        with_blocks, [*_SENSOR_KEYS, "block"], num_partitions
    ).withColumns({"date": utc_date(), "second": F.unix_seconds("ts")})
    next_reading_time = F.lead("second").over(
        Window.partitionBy(*block_keys).orderBy(*_ORDER_COLUMNS)
    )
    duration_sql = f"least(next_second - second, {max_seconds})"
    block_summaries = (
        with_blocks.withColumn("next_second", next_reading_time)
        .groupBy(*block_keys)
        .agg(
            F.expr(
                f"sum(if(next_second IS NULL, 0, {duration_sql})) AS closed_seconds"
            ),
            F.expr(
                f"sum(if(next_second IS NULL, 0, {duration_sql}) * power_consumption) AS closed_kws"
            ),
            F.expr(
                "max(power_consumption) FILTER (WHERE next_second IS NULL) AS open_power"
            ),
            F.min("second").alias("first_second"),
            F.max("second").alias("second"),
            energy_kwh().alias("nominal_kwh"),
        )
    )
    # Each block's last interval is still open; close it using the next block's first timestamp.
    next_block_start = F.lead("first_second").over(
        Window.partitionBy(*_SENSOR_KEYS).orderBy("first_second")
    )
    return (
        block_summaries.withColumn("next_second", next_block_start)
        .withColumn(
            "open_seconds",
            F.expr(f"if(next_second IS NULL, {READING_SECONDS}, {duration_sql})"),
        )
        .groupBy("asset_id", "date")
        .agg(
            F.expr(f"sum(closed_seconds + open_seconds) / {HOUR} AS covered_hours"),
            F.expr(
                f"sum(closed_kws + open_seconds * open_power) / {HOUR} AS integrated_kwh"
            ),
            F.sum("nominal_kwh").alias("nominal_kwh"),
        )
    )
