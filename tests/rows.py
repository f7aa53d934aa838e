"""Builders for small test feeds. Each row is a dict of string values with valid defaults that can be overridden."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa

from plantroom.operators.cleaning import clean_events, clean_telemetry
from plantroom.sources.raw_tables import TABLE_SCHEMAS

START = datetime(2025, 3, 3)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def datetime_at(**offset) -> datetime:
    return START + timedelta(**offset)


def timestamp_at(**offset) -> str:
    return str(datetime_at(**offset))


def date_at(day_offset: int) -> date:
    return datetime_at(days=day_offset).date()


def asset(asset_id, parent=None, **fields) -> dict:
    return {
        "asset_id": asset_id,
        "asset_name": f"Unit {asset_id}",
        "asset_type": "Pump",
        "site_id": "SITE_N",
        "building_id": "BLDG_1",
        "parent_asset_id": parent,
        **fields,
    }


def make_reading(ts=timestamp_at(), power="4", **fields) -> dict:
    return {
        "ts": ts,
        "site_id": "SITE_N",
        "building_id": "BLDG_1",
        "asset_id": "A",
        "sensor_id": "s1",
        "temperature": "20",
        "humidity": "50",
        "pressure": "100",
        "vibration": "1",
        "power_consumption": power,
        "operating_mode": "NORMAL",
        **fields,
    }


def make_event(event_id, ts=timestamp_at(), **fields) -> dict:
    return {
        "event_id": event_id,
        "ts": ts,
        "asset_id": "A",
        "event_type": "Fault",
        "severity": "Low",
        **fields,
    }


def make_arrow_table(table_name: str, rows, first_seq: int = 1) -> pa.Table:
    """Build a raw Arrow table. Rows default to sequence numbers in list order and a shared landing time."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns)
    default_timestamps = {
        "landed_at": datetime_at(hours=1),
        "received_at": datetime_at(hours=1),
    }
    records = [
        {
            "ingest_seq": seq,
            "message_id": seq,
            "file_id": seq,
            "file_name": f"{seq}.csv",
            **default_timestamps,
            **row,
        }
        for seq, row in enumerate(rows, first_seq)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name: str, rows, first_seq: int = 1):
    return spark.createDataFrame(make_arrow_table(table_name, rows, first_seq))


def make_registry(spark, *assets):
    """Build a registry from assets that are already cleaned and deduplicated."""
    return table(spark, "raw_assets", assets or [asset("A"), asset("B")])


def make_clean_readings(spark, rows, registry_df=None):
    return clean_telemetry(
        table(spark, "raw_telemetry", rows), registry_df or make_registry(spark)
    )


def make_clean_events(spark, rows, registry_df=None):
    return clean_events(
        table(spark, "raw_events", rows), registry_df or make_registry(spark)
    )


def plain(value):
    """Convert a timezone-aware datetime to naive UTC. Return other values unchanged."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [tuple(map(plain, row.values())) for row in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
