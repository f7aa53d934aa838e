"""Schemas and storage layout of the warehouse tables."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import ASSETS, EVENTS


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, date partitioning and sort order within each file.

    ``dated_by`` names the source of the partition date, either ``date`` or a timestamp column. If it is unset,
    the table is unpartitioned. With ``filed_as_read``, each task writes its rows to their date partitions without
    a shuffle. This is used for tables with one row per reading and for those already clustered by date.
    """

    schema: str
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    filed_as_read: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return column_names(self.schema)

    @property
    def by_load(self) -> "TableSpec":
        """A copy of this spec with a ``load_id`` column that subpartitions each date."""
        return replace(self, schema=f"{self.schema}, load_id BIGINT")


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Only simple types are supported."""
    return [column.split()[0] for column in schema.split(",")]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns in a DDL schema, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    fields = map(str.split, schema.split(","))
    return df.selectExpr(
        *(
            name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in fields
        )
    )


def literal_frame(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from a literal, avoiding the Python workers ``createDataFrame`` would start."""
    records_json = json.dumps([dict(zip(column_names(schema), row)) for row in rows])
    parsed = F.from_json(F.lit(records_json), f"ARRAY<STRUCT<{schema}>>")
    return spark.sql("SELECT 1").select(F.inline(parsed)).limit(len(rows))


_LOCATION_DDL = "site_id STRING, building_id STRING, asset_id STRING"
_METRICS_DDL = "total_energy_kwh DOUBLE, avg_temperature DOUBLE, total_faults BIGINT"
_ASSET_AND_TIME = ("asset_id", "ts")

STAR_TABLES = {
    "dim_site": TableSpec("site_id STRING, site_name STRING"),
    "dim_building": TableSpec(
        "building_id STRING, building_name STRING, site_id STRING"
    ),
    "dim_asset": TableSpec(ASSETS.clean_schema),
    "dim_time": TableSpec(
        "time_id TIMESTAMP, hour INT, day INT, day_of_week INT, week INT, month INT, year INT, is_weekend INT",
        "time_id",
        ("time_id",),
    ),
    "fact_telemetry": TableSpec(
        f"telemetry_id BIGINT, ts TIMESTAMP, {_LOCATION_DDL}, sensor_id STRING, "
        "temperature DOUBLE, humidity DOUBLE, pressure DOUBLE, vibration DOUBLE, operating_mode STRING",
        "ts",
        _ASSET_AND_TIME,
        filed_as_read=True,
    ),
    "fact_energy": TableSpec(
        f"energy_id BIGINT, ts TIMESTAMP, {_LOCATION_DDL}, power_consumption DOUBLE",
        "ts",
        _ASSET_AND_TIME,
        filed_as_read=True,
    ),
    "fact_event": TableSpec(EVENTS.clean_schema, "ts", _ASSET_AND_TIME),
}

AGGREGATE_TABLES = {
    "agg_hourly_energy": TableSpec(
        f"hour_timestamp TIMESTAMP, {_LOCATION_DDL}, avg_power DOUBLE, energy_kwh DOUBLE",
        "hour_timestamp",
        ("asset_id", "hour_timestamp"),
        filed_as_read=True,
    ),
    "agg_daily_asset_utilization": TableSpec(
        f"date DATE, {_LOCATION_DDL}, total_readings BIGINT, normal_readings BIGINT, utilization_rate DOUBLE",
        "date",
        ("asset_id",),
    ),
    "agg_daily_environmental_conditions": TableSpec(
        f"date DATE, {_LOCATION_DDL}, avg_temperature DOUBLE, avg_humidity DOUBLE, avg_pressure DOUBLE, avg_vibration DOUBLE",
        "date",
        ("asset_id",),
    ),
    "agg_daily_fault_statistics": TableSpec(
        "date DATE, asset_id STRING, total_events BIGINT, "
        "num_alarms BIGINT, num_warnings BIGINT, num_faults BIGINT, num_high_severity BIGINT",
        "date",
        ("asset_id",),
    ),
    "agg_site_metrics": TableSpec(
        f"date DATE, site_id STRING, {_METRICS_DDL}", "date", ("site_id",)
    ),
    "agg_building_metrics": TableSpec(
        f"date DATE, building_id STRING, {_METRICS_DDL}", "date", ("building_id",)
    ),
    "agg_asset_metrics": TableSpec(
        f"date DATE, asset_id STRING, {_METRICS_DDL}", "date", ("asset_id",)
    ),
}

WAREHOUSE_TABLES = {**STAR_TABLES, **AGGREGATE_TABLES}
FACT_TABLES = ("fact_telemetry", "fact_energy", "fact_event")

# The latest version of each event, maintained by merges alongside the warehouse tables.
CURRENT_EVENTS = TableSpec(
    f"{EVENTS.clean_schema}, ingest_seq BIGINT, versions BIGINT", "ts", ("event_id",)
)

# SCD Type 2 history: every version of each asset with its validity interval. A null bound is open-ended.
ASSET_HISTORY = TableSpec(
    "asset_id STRING, version_no INT, valid_from TIMESTAMP, valid_to TIMESTAMP, "
    + ", ".join(f"{name} STRING" for name in ASSETS.fields if name != "asset_id")
)
