"""Build the seven aggregate tables from cleaned readings and events.

Each table drops only the rows with a null in one of its own grouping keys. For example, a reading
without a site is excluded from the site metrics but included in the asset metrics.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from plantroom.feeds import (
    ALARM,
    CONDITIONS,
    FAULT,
    HIGH_SEVERITY,
    NORMAL_MODE,
    WARNING,
)
from plantroom.functions.clock import utc_date, truncate_to_utc_hour
from plantroom.functions.energy import READING_HOURS, energy_kwh
from plantroom.operators.star import enrich_events_with_assets


def hourly_energy(
    readings: DataFrame, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Compute mean power and total energy per hour, site, building and asset."""
    return _group_by_period_and_location(
        readings, truncate_to_utc_hour().alias("hour_timestamp")
    ).agg(
        F.avg("power_consumption").alias("avg_power"),
        energy_kwh(reading_hours).alias("energy_kwh"),
    )


def daily_asset_utilization(readings: DataFrame) -> DataFrame:
    """Compute the fraction of normal-mode readings per asset and day, ignoring readings with a null mode."""
    counts_df = _group_by_period_and_location(readings, utc_date().alias("date")).agg(
        F.count("operating_mode").alias("total_readings"),
        F.count_if(F.col("operating_mode") == NORMAL_MODE).alias("normal_readings"),
    )
    return counts_df.withColumn(
        "utilization_rate", F.try_divide("normal_readings", "total_readings")
    )


def daily_environmental_conditions(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity, pressure and vibration per asset and day, ignoring nulls."""
    return _group_by_period_and_location(readings, utc_date().alias("date")).agg(
        *(F.avg(name).alias(f"avg_{name}") for name in CONDITIONS)
    )


def daily_fault_statistics(events: DataFrame) -> DataFrame:
    """Count events per asset and day by type and severity. Only ``total_events`` excludes null event ids."""
    return events.groupBy(utc_date().alias("date"), "asset_id").agg(
        F.count("event_id").alias("total_events"),
        F.count_if(F.col("event_type") == ALARM).alias("num_alarms"),
        F.count_if(F.col("event_type") == WARNING).alias("num_warnings"),
        F.count_if(F.col("event_type") == FAULT).alias("num_faults"),
        F.count_if(F.col("severity") == HIGH_SEVERITY).alias("num_high_severity"),
    )


def daily_metrics(
    readings: DataFrame,
    events: DataFrame,
    key: str,
    reading_hours: float = READING_HOURS,
) -> DataFrame:
    """Compute energy, mean temperature and event count per day and ``key``, for days present in either feed.

    ``total_faults`` counts events of any type with a non-null id. Missing metrics are filled with zero,
    so a day with only events reports a mean temperature of 0.
    """

    def group_by_day(df: DataFrame) -> GroupedData:
        return df.filter(f"{key} IS NOT NULL").groupBy(utc_date().alias("date"), key)

    stats_df = group_by_day(readings).agg(
        energy_kwh(reading_hours).alias("total_energy_kwh"),
        F.avg("temperature").alias("avg_temperature"),
    )
    event_counts_df = group_by_day(events).agg(
        F.count("event_id").alias("total_faults")
    )
    return stats_df.join(event_counts_df, ["date", key], "full").fillna(0)


def site_metrics(
    readings: DataFrame, events: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute daily metrics per site. Readings use their own ``site_id``; events use their asset's."""
    return daily_metrics(readings, enrich_events_with_assets(events, assets), "site_id")


def building_metrics(
    readings: DataFrame, events: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute daily metrics per building. Readings use their own ``building_id``; events use their asset's."""
    return daily_metrics(
        readings, enrich_events_with_assets(events, assets), "building_id"
    )


def asset_metrics(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute daily metrics per asset."""
    return daily_metrics(readings, events, "asset_id")


def _group_by_period_and_location(readings: DataFrame, period: Column) -> GroupedData:
    valid_df = readings.filter("site_id IS NOT NULL AND building_id IS NOT NULL")
    return valid_df.groupBy(period, "site_id", "building_id", "asset_id")
