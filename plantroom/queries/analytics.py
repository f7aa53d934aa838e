"""Analytical queries for energy consumption, asset activity and faults."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import TELEMETRY
from plantroom.operators import (
    activity,
    cleaning,
    consumption,
    faults,
    series,
    star,
    summaries,
)
from plantroom.queries.modelling import agg_asset_metrics
from plantroom.scratch import materialize
from plantroom.sources.raw_tables import RawTables

# Fixed reference time that makes "last 30 days" queries over archived data reproducible.
ARCHIVE_AS_OF = datetime(2026, 1, 4, tzinfo=timezone.utc)


def top_energy_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten assets by energy consumption."""
    tables = RawTables(spark, folder)
    return consumption.top_energy_assets(
        cleaning.get_distinct_valid_rows(tables.raw(TELEMETRY), TELEMETRY),
        tables.assets,
    )


def daily_site_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute energy consumption per site and UTC day."""
    return consumption.compute_daily_site_energy(RawTables(spark, folder).readings)


def avg_daily_site_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average daily energy consumption per site."""
    return consumption.compute_avg_daily_site_energy(RawTables(spark, folder).readings)


def site_energy_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a site's energy consumption increased by more than 50%."""
    return consumption.find_site_energy_spikes(RawTables(spark, folder).readings)


def local_day_site_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily energy consumption per site, using the site's local time zone."""
    tables = RawTables(spark, folder)
    return consumption.compute_local_day_site_energy(
        tables.readings, tables.table("site_directory")
    )


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly energy consumption by asset, building and site, with a total across all sites."""
    return consumption.compute_energy_rollup(RawTables(spark, folder).readings)


def time_weighted_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-weighted daily energy per asset, alongside the estimate based on fixed 15-minute intervals."""
    return series.time_weighted_energy(RawTables(spark, folder).readings)


def silent_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets with no telemetry in the last 24 hours of the data, including those that never reported."""
    tables = RawTables(spark, folder)
    return activity.silent_assets(
        cleaning.get_valid_rows(tables.raw(TELEMETRY), TELEMETRY), tables.assets
    )


def hourly_building_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of readings in normal operating mode per building and hour."""
    return activity.hourly_building_utilization(RawTables(spark, folder).readings)


def list_sites(spark: SparkSession, folder: str) -> DataFrame:
    """List the site IDs available for drill-down."""
    return star.build_dim_site(RawTables(spark, folder).assets).select("site_id")


def asset_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the daily asset metrics and return each asset's history ordered by date."""
    return activity.asset_daily_history(
        materialize(agg_asset_metrics(spark, folder)), RawTables(spark, folder).assets
    )


def asset_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total energy, average temperature and event count per asset."""
    return activity.asset_kpis(agg_asset_metrics(spark, folder))


def sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's temperature, humidity, pressure and vibration as an ordered time series for charting."""
    return activity.sensor_series(RawTables(spark, folder).readings)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's reporting gaps and the number of missed readings."""
    return series.find_reporting_gaps(RawTables(spark, folder).readings)


def missing_value_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill short gaps in each sensor's humidity, pressure and vibration values."""
    return series.fill_missing_values(RawTables(spark, folder).readings)


def operating_mode_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group each sensor's consecutive readings into runs of the same operating mode, with energy per run."""
    return series.operating_mode_runs(RawTables(spark, folder).readings)


def frequent_fault_assets(
    spark: SparkSession, folder: str, as_of: datetime = ARCHIVE_AS_OF
) -> DataFrame:
    """Find assets with more than ten faults since 30 days before ``as_of``."""
    tables = RawTables(spark, folder)
    return faults.find_frequent_fault_assets(tables.events, tables.assets, as_of)


def manufacturer_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fault counts and mean time between faults by equipment type and manufacturer."""
    tables = RawTables(spark, folder)
    return faults.compute_manufacturer_reliability(tables.events, tables.assets)


def conditions_before_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the affected asset's sensor readings in the hour before each fault."""
    tables = RawTables(spark, folder)
    return faults.compute_conditions_before_faults(tables.events, tables.readings)


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active sensors per site and day, with totals."""
    return summaries.estimate_active_sensors(RawTables(spark, folder).readings)


def approx_measure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate measure percentiles per equipment type, for use in setting outlier thresholds."""
    tables = RawTables(spark, folder)
    return summaries.estimate_measure_percentiles(tables.readings, tables.assets)


def approx_frequent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent event messages to help identify nuisance alarms."""
    return summaries.find_frequent_messages(RawTables(spark, folder).events)
