"""Build the aggregate tables incrementally from sums and counts that are additive across loads.

One pass over the clean rows computes partial sums at the finest grain the requested tables need. Each
table is a roll-up of those sums and matches the output of its operator in ``aggregates``.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import (
    ALARM,
    CONDITIONS,
    FAULT,
    HIGH_SEVERITY,
    NORMAL_MODE,
    WARNING,
)
from plantroom.functions.clock import DAY, HOUR, utc_date, truncate_to_utc_hour
from plantroom.functions.energy import READING_HOURS
from plantroom.operators.star import enrich_events_with_assets
from plantroom.schemas import AGGREGATE_TABLES, literal_frame

_KEYS = {
    "date": "DATE",
    "hour_timestamp": "TIMESTAMP",
    "site_id": "STRING",
    "building_id": "STRING",
    "asset_id": "STRING",
}
_READING_SUMS = {
    "readings": "count(*)",
    "power": "sum(power_consumption)",
    "total_readings": "count(operating_mode)",
    "normal_readings": f"count_if(operating_mode = '{NORMAL_MODE}')",
    **{
        f"{name}_{func}": f"{func}({name})"
        for name in CONDITIONS
        for func in ("sum", "count")
    },
}
_EVENT_SUMS = {
    "events": "count(*)",
    "total_events": "count(event_id)",
    "num_alarms": f"count_if(event_type = '{ALARM}')",
    "num_warnings": f"count_if(event_type = '{WARNING}')",
    "num_faults": f"count_if(event_type = '{FAULT}')",
    "num_high_severity": f"count_if(severity = '{HIGH_SEVERITY}')",
}

# The only sums required at hourly grain.
_HOURLY_SUMS = ("readings", "power")

# Output columns that are not simply a sum of the same name. Hourly metrics read already aggregated sums.
_DERIVED_METRICS = {
    "avg_power": "power / readings",
    "energy_kwh": f"power * {READING_HOURS}D",
    "total_energy_kwh": f"coalesce(sum(power) * {READING_HOURS}D, 0)",
    "utilization_rate": "try_divide(sum(normal_readings), sum(total_readings))",
    **{
        f"avg_{name}": f"try_divide(sum({name}_sum), sum({name}_count))"
        for name in CONDITIONS[1:]
    },
    "avg_temperature": "coalesce(sum(temperature_sum) / sum(temperature_count), 0)",
    "total_faults": "coalesce(sum(total_events), 0)",
}

# Tables built from a single feed.
_SINGLE_FEED_TABLES = {
    "agg_hourly_energy": "readings",
    "agg_daily_asset_utilization": "readings",
    "agg_daily_environmental_conditions": "readings",
    "agg_daily_fault_statistics": "events",
}


def partial_sums_schema(table_names: Collection[str]) -> str:
    """Return the DDL schema of the ``compute_partial_sums`` output for the given tables."""
    sum_exprs = _READING_SUMS | _EVENT_SUMS
    column_types = _KEYS | {
        name: "DOUBLE" if sql.startswith("sum") else "BIGINT"
        for name, sql in sum_exprs.items()
    }
    return ", ".join(
        f"{name} {column_types[name]}"
        for name in _required_columns(table_names, column_types)
    )


def depends_on_events(table_name: str) -> bool:
    """Return whether an aggregate table depends on the event log."""
    return _SINGLE_FEED_TABLES.get(table_name) != "readings"


def compute_partial_sums(
    table_names: Collection[str],
    readings: DataFrame | None,
    events: DataFrame | None,
    assets: DataFrame,
) -> DataFrame:
    """Compute the partial sums for the given tables from either feed or both.

    Events are enriched with their asset's site and building. The result is partitioned by date, so it
    can be written without another shuffle.
    """
    keys = _required_columns(table_names, _KEYS)
    enriched_events = (
        None if events is None else enrich_events_with_assets(events, assets)
    )
    partials = [literal_frame(assets.sparkSession, partial_sums_schema(table_names))]
    for df, sum_exprs in ((readings, _READING_SUMS), (enriched_events, _EVENT_SUMS)):
        if df is not None and (
            required_sums := _required_columns(table_names, sum_exprs)
        ):
            with_time_keys = df.withColumns(
                {"date": utc_date(), "hour_timestamp": truncate_to_utc_hour()}
            )
            partials.append(
                _aggregate_by_day(
                    with_time_keys,
                    keys,
                    {name: sum_exprs[name] for name in required_sums},
                )
            )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), partials
    )


def with_event_sums(
    table_name: str, reading_sums: DataFrame, events: DataFrame, assets: DataFrame
) -> DataFrame:
    """Union the reading sums with any event sums that the table requires."""
    if not depends_on_events(table_name):
        return reading_sums
    return reading_sums.unionByName(
        compute_partial_sums([table_name], None, events, assets),
        allowMissingColumns=True,
    )


def roll_up_partial_sums(table_name: str, partial_sums: DataFrame) -> DataFrame:
    """Roll up partial sums from any number of loads into one table. The hourly table is partitioned by date."""
    columns = AGGREGATE_TABLES[table_name].columns
    keys = [column for column in columns if column in _KEYS]
    metric_exprs = [
        f"{_DERIVED_METRICS.get(column, f'sum({column})')} AS {column}"
        for column in columns[len(keys) :]
    ]
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL"
        for column in (*keys, _SINGLE_FEED_TABLES.get(table_name, "date"))
    )
    if "hour_timestamp" not in keys:
        return (
            partial_sums.filter(not_null_filter)
            .groupBy(*keys)
            .agg(*map(F.expr, metric_exprs))
        )
    hourly_totals = _aggregate_by_day(
        partial_sums.filter(not_null_filter),
        ["date", *keys],
        {name: f"sum({name})" for name in _HOURLY_SUMS},
    )
    return hourly_totals.selectExpr(*keys, *metric_exprs)


def _aggregate_by_day(
    df: DataFrame, keys: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``keys`` and rebalance so that each partition holds few distinct ``date`` values.

    An hourly row's keys are larger than its sums, so a day's hours are packed into one row for the shuffle.
    Sums not required at hourly grain are computed over the whole day and assigned to its first hourly row.
    """
    hourly_columns = [
        name for name in sum_exprs if name in _HOURLY_SUMS and "hour_timestamp" in keys
    ]
    daily_exprs = {
        name: F.expr(sql).alias(name)
        for name, sql in sum_exprs.items()
        if name not in hourly_columns
    }
    if not hourly_columns:
        return df.groupBy(*keys).agg(*daily_exprs.values()).hint("rebalance", "date")

    def build_hour_struct_sql(hour: int) -> str:
        fields = (
            f"{sum_exprs[name]} FILTER (WHERE _hour = {hour}) AS {name}"
            for name in hourly_columns
        )
        return f"struct({hour} AS _hour, {', '.join(fields)})"

    midnight = f"unix_date(date) * {DAY}L"
    daily_df = (
        df.withColumn(
            "_hour", F.expr(f"(unix_seconds(hour_timestamp) - {midnight}) DIV {HOUR}")
        )
        .groupBy(*(key for key in keys if key != "hour_timestamp"))
        .agg(
            F.expr(
                f"array({', '.join(map(build_hour_struct_sql, range(DAY // HOUR)))}) AS _hours"
            ),
            *daily_exprs.values(),
        )
        .withColumn("_hours", F.expr("filter(_hours, hour -> hour.readings > 0)"))
    )
    hourly_df = daily_df.hint("rebalance", "date").selectExpr(
        "*", "posexplode(_hours) AS (_place, _sums)"
    )
    return hourly_df.withColumn(
        "hour_timestamp",
        F.expr(f"timestamp_seconds({midnight} + _sums._hour * {HOUR})"),
    ).select(
        *keys,
        *(f"_sums.{name}" for name in hourly_columns),
        *(F.expr(f"if(_place = 0, {name}, NULL) AS {name}") for name in daily_exprs),
    )


def _required_columns(
    table_names: Collection[str], candidates: Iterable[str]
) -> list[str]:
    """Return the candidate key or sum columns that any of the given tables depends on."""
    columns = [
        column
        for name in table_names
        for column in (
            *AGGREGATE_TABLES[name].columns,
            _SINGLE_FEED_TABLES.get(name, "date"),
        )
    ]
    referenced = {
        "date",
        *(
            token
            for column in columns
            for token in re.findall(r"\w+", _DERIVED_METRICS.get(column, column))
        ),
    }
    return [name for name in candidates if name in referenced]
