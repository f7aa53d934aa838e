"""Build the star schema's dimension and fact tables from the asset registry and the cleaned feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import ASSETS, CONDITIONS, EVENTS
from plantroom.functions.clock import hour_of_day, utc_date
from plantroom.operators.cleaning import nullify_missing_values
from plantroom.operators.ordering import with_bitmap_row_number
from plantroom.operators.relational import lookup

_READING_DIMENSION_KEYS = ("ts", "site_id", "building_id", "asset_id")
_EVENT_ORDER = ("message_id", "ingest_seq")


def dim_asset(assets: DataFrame) -> DataFrame:
    """Select the eight registry fields of every asset, including assets without a location."""
    return assets.selectExpr(*ASSETS.fields)


def build_dim_site(assets: DataFrame) -> DataFrame:
    """Return the distinct sites in the asset registry, with display names."""
    sites = assets.select("site_id").dropna().distinct()
    return sites.selectExpr(
        "site_id", "replace(site_id, 'SITE_', 'Site ') AS site_name"
    )


def build_dim_building(assets: DataFrame) -> DataFrame:
    """Return the distinct buildings with their site and display name. A building under two sites appears twice."""
    buildings = assets.select("building_id", "site_id").dropna().distinct()
    return buildings.selectExpr(
        "building_id",
        "replace(building_id, 'BLDG_', 'Building ') AS building_name",
        "site_id",
    )


def build_dim_time(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct reading or event timestamp with its UTC calendar attributes.

    Weekdays run from Monday 0 to Sunday 6. The week is the ISO week but the year is the calendar
    year, so the last days of December can be in week 1.
    """
    # A distinct on each side of the union lets the optimizer skip the upstream deduplication in cleaning.
    timestamps = (
        readings.select("ts")
        .distinct()
        .union(events.select("ts").distinct())
        .distinct()
    )
    return timestamps.withColumns(
        {"hour": hour_of_day(), "date": utc_date()}
    ).selectExpr(
        "ts AS time_id",
        "hour",
        "day(date) AS day",
        "weekday(date) AS day_of_week",
        "weekofyear(date) AS week",
        "month(date) AS month",
        "year(date) AS year",
        "int(weekday(date) >= 5) AS is_weekend",
    )


def with_reading_keys(readings: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``reading_id``, the surrogate key shared by both reading fact tables, consecutive from 1 in load order."""
    return with_bitmap_row_number(readings, "reading_id", folder=folder)


def fact_telemetry(keyed_readings: DataFrame) -> DataFrame:
    """Build the telemetry fact table, with every reading field except power consumption."""
    return keyed_readings.selectExpr(
        "reading_id AS telemetry_id",
        *_READING_DIMENSION_KEYS,
        "sensor_id",
        *CONDITIONS,
        "operating_mode",
    )


def fact_energy(keyed_readings: DataFrame) -> DataFrame:
    """Build the narrow power consumption fact table, in kW, with one row per ``fact_telemetry`` row."""
    return keyed_readings.selectExpr(
        "reading_id AS energy_id", *_READING_DIMENSION_KEYS, "power_consumption"
    )


def fact_event(events: DataFrame) -> DataFrame:
    """Build the event fact table from the six fields of each clean event."""
    return events.selectExpr(*EVENTS.fields)


def build_registry_dimensions(assets: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions that depend only on the asset registry, keyed by table name."""
    return {
        "dim_asset": dim_asset(assets),
        "dim_building": build_dim_building(assets),
        "dim_site": build_dim_site(assets),
    }


def build_fact_tables(
    keyed_readings: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Build the three fact tables, keyed by table name."""
    return {
        "fact_telemetry": fact_telemetry(keyed_readings),
        "fact_energy": fact_energy(keyed_readings),
        "fact_event": fact_event(events),
    }


def build_star_tables(
    assets: DataFrame, keyed_readings: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Build all seven star schema tables, keyed by table name."""
    dimensions = {
        "dim_time": build_dim_time(keyed_readings, events),
        **build_registry_dimensions(assets),
    }
    return build_fact_tables(keyed_readings, events) | dimensions


def enrich_events_with_assets(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Left join events to the asset registry to add the site, building and other asset fields."""
    return lookup(events, dim_asset(assets), ["asset_id"], "left")


def merge_asset_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the existing versions, keeping each asset's registry row and latest update.

    Registry rows have a null ``ingest_seq``. Redelivered or stale updates have no effect.
    """
    columns = ["ingest_seq", *ASSETS.fields]
    valid_updates = (
        nullify_missing_values(updates, ASSETS.fields)
        .filter("asset_id IS NOT NULL")
        .selectExpr(*columns)
    )
    versions = (
        existing.selectExpr(*columns)
        .union(valid_updates)
        .groupBy("asset_id", F.isnull("ingest_seq"))
    )
    return versions.agg(F.max(F.struct(*columns)).alias("latest")).select("latest.*")


def get_current_assets(versions: DataFrame) -> DataFrame:
    """Return the current row for each asset. An update replaces the entire registry row.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``, relative to the registry.
    """
    details_sql = (
        f"struct({', '.join(name for name in ASSETS.fields if name != 'asset_id')})"
    )
    merged = versions.groupBy("asset_id").agg(
        F.expr(f"max({details_sql}) FILTER (WHERE ingest_seq IS NULL) AS listed"),
        F.expr(f"max({details_sql}) FILTER (WHERE ingest_seq IS NOT NULL) AS updated"),
    )
    return merged.selectExpr(
        "asset_id",
        "coalesce(updated, listed) AS details",
        """CASE WHEN listed IS NULL THEN 'inserted'
                WHEN updated IS NULL OR updated <=> listed THEN 'unchanged'
                ELSE 'updated' END AS change""",
    ).select("asset_id", "details.*", "change")


def get_event_versions(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first occurrence's ``message_id`` and ``ingest_seq``. Broker rows sort last."""
    first_occurrence = F.min(F.struct(*_EVENT_ORDER)).alias("first")
    return (
        events.groupBy(*EVENTS.fields)
        .agg(first_occurrence)
        .select(*EVENTS.fields, "first.*")
    )


def get_latest_event_versions(versions: DataFrame) -> DataFrame:
    """Return the latest ``get_event_versions`` row per event id, with the version count as ``versions``."""
    latest = F.max(
        F.struct(*_EVENT_ORDER, *(name for name in EVENTS.fields if name != "event_id"))
    )
    merged = versions.groupBy("event_id").agg(
        latest.alias("latest"), F.count("*").alias("versions")
    )
    return merged.select("event_id", "latest.*", "versions")
