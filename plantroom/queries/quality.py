"""Data quality queries that audit the raw feeds and report how the load handles invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import EVENTS, FEEDS, TELEMETRY
from plantroom.operators import audit, constraints, star
from plantroom.operators.cleaning import nullify_missing_values
from plantroom.plans.intake import quarantine_feed
from plantroom.plans.quality_report import (
    audit_csv_feeds,
    read_quality_report,
    report_headline,
    report_metrics,
    save_quality_report,
)
from plantroom.scratch import materialize, session_folder, temporary_folder
from plantroom.sources.raw_tables import RawTables

_TIMED_FEEDS = (TELEMETRY, EVENTS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the audit job on a CSV export of the feeds and return all metrics from the saved report."""
    report_path = f"{session_folder(spark, 'audit')}/report.json"
    with temporary_folder(spark, "csv") as export_folder:
        return report_metrics(
            audit_csv_feeds(
                spark, *RawTables(spark, folder).export_csv(export_folder), report_path
            )
        )


def quality_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Save the quality report, read it back, and return the summary metrics for the dashboard."""
    tables = RawTables(spark, folder)
    report_path = f"{session_folder(spark, 'audit')}/report.json"
    save_quality_report({feed: tables.raw(feed) for feed in FEEDS}, report_path)
    return report_headline(read_quality_report(spark, report_path))


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows in each feed."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {feed: audit.record_count(tables.raw(feed)) for feed in FEEDS}
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per field in each raw feed."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {feed: audit.null_profile(tables.raw(feed), feed) for feed in FEEDS}
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows in each feed, excluding first occurrences."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {feed: audit.count_duplicates(tables.raw(feed), feed) for feed in FEEDS}
    )


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find all groups of duplicate records in the three feeds."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {feed: audit.find_duplicate_rows(tables.raw(feed), feed) for feed in FEEDS}
    )


def unknown_asset_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw readings and events that do not reference a registered asset."""
    tables = RawTables(spark, folder)
    asset_refs = {
        feed: tables.raw(feed).select("ingest_seq", "asset_id") for feed in _TIMED_FEEDS
    }
    return audit.union_feed_results(
        {
            feed: audit.find_unknown_asset_rows(df, tables.assets)
            for feed, df in asset_refs.items()
        }
    )


def unknown_asset_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the unregistered asset IDs in readings and events, ranked by first occurrence."""
    tables = RawTables(spark, folder)
    unknown_counts = {
        feed: audit.count_unknown_assets(tables.raw(feed), tables.assets)
        for feed in _TIMED_FEEDS
    }
    return audit.union_feed_results(
        {feed: audit.rank_by_first_seen(df) for feed, df in unknown_counts.items()}
    )


def invalid_timestamp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw readings and events with invalid timestamps."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {feed: audit.invalid_timestamp_rows(tables.raw(feed)) for feed in _TIMED_FEEDS}
    )


def range_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw readings whose temperature or power is outside the operating range."""
    return audit.find_range_outliers(RawTables(spark, folder).raw(TELEMETRY))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw readings that are more than a day older than the latest reading."""
    return audit.late_arrivals(RawTables(spark, folder).raw(TELEMETRY)).drop("ts_text")


def violation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of each violation type: temperature outliers, power outliers and late readings."""
    return audit.sample_violations(RawTables(spark, folder).raw(TELEMETRY))


def missing_values_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and unparseable measures per asset to help identify failed sensor channels."""
    tables = RawTables(spark, folder)
    return audit.missing_values_by_asset(tables.raw(TELEMETRY), tables.assets)


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate, rejected, loaded and late rows in each landed batch."""
    tables = RawTables(spark, folder)
    return audit.union_feed_results(
        {
            feed: audit.reconcile_batches(tables.raw(feed), tables.assets, feed)
            for feed in _TIMED_FEEDS
        }
    )


def location_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets whose readings have a site or building that does not match the registry."""
    tables = RawTables(spark, folder)
    return audit.find_location_mismatches(tables.readings, tables.assets)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that would violate the star schema's primary key, NOT NULL or foreign key constraints."""
    tables = RawTables(spark, folder)
    # The telemetry and energy facts have the same rows, and only their location columns can violate a constraint.
    location_counts = materialize(
        tables.readings.groupBy("site_id", "building_id").agg(
            F.count("*").alias("row_count")
        )
    )
    facts = {
        "fact_telemetry": location_counts,
        "fact_energy": location_counts,
        "fact_event": tables.events,
    }
    return constraints.constraint_violations(
        facts | star.build_registry_dimensions(tables.assets)
    )


def telemetry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine all rejected readings and return the checked fields with the rejection reasons."""
    tables = RawTables(spark, folder)
    rejected_readings = quarantine_feed(
        tables.raw(TELEMETRY),
        tables.assets,
        TELEMETRY,
        session_folder(spark, "quarantine"),
    )
    return nullify_missing_values(rejected_readings, TELEMETRY.fields).selectExpr(
        "ingest_seq",
        "asset_id",
        "ts AS ts_text",
        "temperature AS temperature_text",
        "power_consumption AS power_text",
        "reasons",
    )
