"""Queries that build the cleaned feeds, star schema and aggregate tables."""

from pyspark.sql import DataFrame, SparkSession

from plantroom.operators import aggregates, star
from plantroom.sources.raw_tables import RawTables


def clean_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, deduplicated readings, excluding unknown assets, invalid timestamps and out-of-range values."""
    return RawTables(spark, folder).readings.drop("landed_at")


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated events, excluding unknown assets and invalid timestamps."""
    return RawTables(spark, folder).events.drop("landed_at")


def dim_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the asset dimension used to validate all feeds, keeping the first registry row per asset."""
    return star.dim_asset(RawTables(spark, folder).assets)


def dim_site(spark: SparkSession, folder: str) -> DataFrame:
    """Build the site dimension from the asset registry, with display names."""
    return star.build_dim_site(RawTables(spark, folder).assets)


def dim_building(spark: SparkSession, folder: str) -> DataFrame:
    """Build the building dimension from the asset registry, with site IDs and display names."""
    return star.build_dim_building(RawTables(spark, folder).assets)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension, with calendar attributes for each distinct timestamp in the cleaned feeds."""
    tables = RawTables(spark, folder)
    return star.build_dim_time(tables.readings, tables.events)


def fact_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Build the telemetry fact table, with consecutive surrogate keys in ingestion order."""
    return star.fact_telemetry(
        star.with_reading_keys(RawTables(spark, folder).readings)
    )


def fact_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Build the energy fact table, with the same surrogate keys as the telemetry fact table."""
    return star.fact_energy(star.with_reading_keys(RawTables(spark, folder).readings))


def fact_event(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event fact table."""
    return star.fact_event(RawTables(spark, folder).events)


def events_with_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the cleaned events with asset attributes from the registry."""
    tables = RawTables(spark, folder)
    return star.enrich_events_with_assets(
        tables.events.drop("landed_at"), tables.assets
    )


def agg_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average power and energy consumption per asset and hour."""
    return RawTables(spark, folder).per_asset(aggregates.hourly_energy)


def agg_daily_asset_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of readings in normal operating mode per asset and day."""
    return RawTables(spark, folder).per_asset(aggregates.daily_asset_utilization)


def agg_daily_environmental_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average temperature, humidity, pressure and vibration per asset and day."""
    return RawTables(spark, folder).per_asset(aggregates.daily_environmental_conditions)


def agg_daily_fault_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count alarms, warnings, faults and high-severity events per asset and day."""
    return aggregates.daily_fault_statistics(RawTables(spark, folder).events)


def agg_site_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total energy, average temperature and event count per site and day."""
    tables = RawTables(spark, folder)
    return aggregates.site_metrics(tables.readings, tables.events, tables.assets)


def agg_building_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total energy, average temperature and event count per building and day."""
    tables = RawTables(spark, folder)
    return aggregates.building_metrics(tables.readings, tables.events, tables.assets)


def agg_asset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total energy, average temperature and event count per asset and day."""
    tables = RawTables(spark, folder)
    return tables.per_asset(
        lambda readings: aggregates.asset_metrics(readings, tables.events)
    )
