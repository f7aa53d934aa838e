"""Queries that replay the archive through a streaming job in increments, restarting the job between them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from plantroom.feeds import EVENTS, TELEMETRY
from plantroom.scratch import session_folder
from plantroom.sources.raw_tables import RawTables
from plantroom.streaming.broker import BuildingMetrics, RawMessages
from plantroom.streaming.closed_hours import WATERMARK_DELAY, ClosedHours
from plantroom.streaming.events import EventBursts, FaultAlerts
from plantroom.streaming.metrics import SiteMetrics
from plantroom.streaming.replay import replay
from plantroom.streaming.telemetry import (
    AssetStatus,
    CleanReadings,
    HourlyEnergy,
    LateArrivals,
)


def stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Append broker messages to the bronze table unchanged and return its contents."""
    job = RawMessages(spark, session_folder(spark, "stream"))
    return replay(
        job, RawTables(spark, folder).table("broker_messages"), arrived_at="received_at"
    )


def stream_broker_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute daily building metrics from broker messages."""
    tables = RawTables(spark, folder)
    job = BuildingMetrics(spark, session_folder(spark, "stream"), tables.assets)
    return replay(job, tables.table("broker_messages"), arrived_at="received_at")


def stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and deduplicate the telemetry stream and return the clean readings."""
    tables = RawTables(spark, folder)
    return replay(
        CleanReadings(spark, session_folder(spark, "stream"), tables.assets),
        tables.raw(TELEMETRY),
    )


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that are more than a day older than the latest reading in their batch."""
    return replay(
        LateArrivals(spark, session_folder(spark, "stream")),
        RawTables(spark, folder).raw(TELEMETRY),
    )


def stream_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute hourly power and energy per asset from the telemetry stream."""
    tables = RawTables(spark, folder)
    return replay(
        HourlyEnergy(spark, session_folder(spark, "stream"), tables.assets),
        tables.raw(TELEMETRY),
    )


def stream_closed_hours(
    spark: SparkSession, folder: str, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return each asset's hourly energy as finalized when the watermark closed the window."""
    tables = RawTables(spark, folder)
    return replay(
        ClosedHours(spark, session_folder(spark, "stream"), tables.assets, delay),
        tables.raw(TELEMETRY),
    )


def stream_asset_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each asset's latest reading and whether it has stopped reporting."""
    tables = RawTables(spark, folder)
    return replay(
        AssetStatus(spark, session_folder(spark, "stream"), tables.assets),
        tables.raw(TELEMETRY),
    )


def stream_fault_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert emitted for each asset when it exceeded ten faults within 30 days."""
    tables = RawTables(spark, folder)
    return replay(
        FaultAlerts(spark, session_folder(spark, "stream"), tables.assets),
        tables.raw(EVENTS),
    )


def stream_event_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the event stream into bursts and return one incident per burst."""
    tables = RawTables(spark, folder)
    return replay(
        EventBursts(spark, session_folder(spark, "stream"), tables.assets),
        tables.raw(EVENTS),
    )


def stream_site_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute daily site metrics from the telemetry and event streams."""
    tables = RawTables(spark, folder)
    job = SiteMetrics(spark, session_folder(spark, "stream"), tables.assets)
    return replay(job, tables.raw(TELEMETRY), tables.raw(EVENTS))
