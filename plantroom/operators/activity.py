"""Equipment reporting status, utilization and per-asset history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.feeds import CONDITIONS, NORMAL_MODE
from plantroom.functions.clock import HOUR, seconds_between, truncate_to_utc_hour
from plantroom.functions.energy import rounded_quotient
from plantroom.operators.cleaning import filter_registered_assets
from plantroom.operators.hierarchy import AssetSelection, select_assets
from plantroom.operators.ordering import BLOCK_ROWS, with_row_number, plan_time_blocks
from plantroom.operators.relational import lookup, global_aggregate
from plantroom.scratch import materialize

SILENT_AFTER_HOURS = 24


def get_reporting_status(
    last_reports: DataFrame, assets: DataFrame, hours: int = SILENT_AFTER_HOURS
) -> DataFrame:
    """Return every asset with its last report and a ``status``: ``reporting``, ``silent`` or ``never_reported``.

    ``last_reports`` has one row per asset with its ``last_reported_time``. Staleness is measured against the
    latest of those times rather than wall-clock time, so historical data gives the status as of that time.
    """
    status = (
        F.when(F.isnull("last_reported_time"), "never_reported")
        .when(
            seconds_between("last_reported_time", "_present") > hours * HOUR, "silent"
        )
        .otherwise("reporting")
    )
    return (
        assets.join(last_reports, "asset_id", "left")
        .withColumn(
            "_present", global_aggregate(last_reports, F.max("last_reported_time"))
        )
        .withColumn("status", status)
        .drop("_present")
    )


def silent_assets(
    readings: DataFrame, assets: DataFrame, hours: int = SILENT_AFTER_HOURS
) -> DataFrame:
    """Return assets with no valid reading within ``hours`` of the latest reading from any registered asset."""
    valid_df = readings.filter("asset_id IS NOT NULL")
    latest_df = valid_df.groupBy("asset_id").agg(
        F.max("ts").alias("last_reported_time")
    )
    silent_df = get_reporting_status(
        filter_registered_assets(latest_df, assets), assets, hours
    ).filter("status != 'reporting'")
    return silent_df.select(
        "asset_id", "asset_name", "asset_type", "site_id", "last_reported_time"
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each asset's latest ``ts`` with the maximum temperature and power at that timestamp.

    The result can be re-aggregated incrementally with newer readings, and duplicates do not affect it.
    """
    return readings.groupBy("asset_id").agg(
        F.max("ts").alias("ts"),
        *(
            F.expr(f"max(struct(ts, {name})).{name} AS {name}")
            for name in ("temperature", "power_consumption")
        ),
    )


def get_recent_readings(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Return each asset's readings within ``hours`` of its own latest reading, however old that reading is."""
    latest_df = materialize(
        readings.groupBy("asset_id").agg(F.max("ts").alias("_latest"))
    )
    is_recent = seconds_between("ts", "_latest") <= hours * HOUR
    return lookup(readings, latest_df, ["asset_id"]).filter(is_recent).drop("_latest")


def hourly_building_utilization(
    readings: DataFrame, limit: int | None = None
) -> DataFrame:
    """Compute the percentage of normal-mode readings per building and hour, rounded to two decimal places.

    Unlike daily asset utilization, the denominator includes readings with a null mode. If ``limit`` is
    set, only the first rows ordered by building and hour are returned, as a preview.
    """
    counts_df = (
        readings.filter("building_id IS NOT NULL")
        .groupBy("building_id", truncate_to_utc_hour().alias("hour_timestamp"))
        .agg(
            F.count_if(F.col("operating_mode") == NORMAL_MODE).alias("normal_readings"),
            F.count("*").alias("total_readings"),
        )
    )
    percentage = rounded_quotient(
        F.col("normal_readings") * 100, F.col("total_readings")
    )
    hourly_df = counts_df.withColumn("utilization_percentage", percentage)
    return (
        hourly_df
        if limit is None
        else hourly_df.orderBy("building_id", "hour_timestamp").limit(limit)
    )


def asset_daily_history(
    asset_metrics: DataFrame, assets: DataFrame, selection: AssetSelection = None
) -> DataFrame:
    """Return the selected assets' daily metrics, numbered by date and enriched from the asset registry."""
    df = select_assets(asset_metrics, selection).join(
        assets.select("asset_id", "asset_name", "site_id"), "asset_id"
    )
    day_no = (
        F.row_number()
        .over(Window.partitionBy("asset_id").orderBy("date"))
        .alias("day_no")
    )
    return df.select(
        "site_id",
        "asset_id",
        "asset_name",
        day_no,
        "date",
        "total_energy_kwh",
        "avg_temperature",
        "total_faults",
    )


def asset_kpis(asset_metrics: DataFrame, selection: AssetSelection = None) -> DataFrame:
    """Compute total energy, mean temperature and event count for each selected asset that has daily metrics.

    The temperature is an unweighted mean of daily means, including days that have only events.
    """
    return (
        select_assets(asset_metrics, selection)
        .groupBy("asset_id")
        .agg(
            F.sum("total_energy_kwh").alias("total_energy_kwh"),
            F.avg("avg_temperature").alias("avg_temperature"),
            F.sum("total_faults").alias("total_faults"),
        )
    )


def sensor_series(
    readings: DataFrame,
    selection: AssetSelection = None,
    measures: Sequence[str] = CONDITIONS,
    sequence: str = "ingest_seq",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number each selected asset's readings by timestamp, breaking ties with the unique ``sequence`` column.

    Each task sorts about ``block_rows`` rows.
    """
    selected_df = select_assets(readings, selection)
    bucketed_df, num_tasks = plan_time_blocks(
        selected_df, ["asset_id"], max_rows=block_rows, sequence=sequence
    )
    numbered_df = with_row_number(
        bucketed_df,
        "point_no",
        ["asset_id"],
        ["ts", sequence],
        [F.col("block")],
        num_tasks,
    )
    return numbered_df.select("asset_id", "point_no", "ts", *measures)
