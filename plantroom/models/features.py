"""The daily feature table for predictive maintenance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.feeds import FAULT, WARNING
from plantroom.functions.clock import utc_date
from plantroom.functions.energy import energy_kwh
from plantroom.operators.relational import global_aggregate
from plantroom.scratch import materialize

HISTORY_DAYS = 7


def build_asset_day_features(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Build one feature row per asset and day with readings, labelled with whether a fault occurs the next day.

    ``vibration_ratio`` compares the day with the previous seven days; ``faults_7d`` covers the day and the
    previous six. Only the label uses future data, and it is null on the latest reading date across all assets.
    """
    group_keys = ["asset_id", utc_date().alias("date")]
    stats_df = readings.groupBy(*group_keys).agg(
        F.count("*").alias("reading_count"),
        energy_kwh().alias("energy_kwh"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("vibration").alias("avg_vibration"),
        F.max("vibration").alias("max_vibration"),
    )
    event_counts_df = events.groupBy(*group_keys).agg(
        F.count_if(F.col("event_type") == WARNING).alias("warning_count"),
        F.count_if(F.col("event_type") == FAULT).alias("faults"),
    )
    daily_df = materialize(
        stats_df.join(event_counts_df, ["asset_id", "date"], "full").fillna(
            0, ["warning_count", "faults"]
        )
    )

    date_window = Window.partitionBy("asset_id").orderBy(F.unix_date("date"))
    baseline_vibration = F.avg("avg_vibration").over(
        date_window.rangeBetween(-HISTORY_DAYS, -1)
    )
    fault_next_day = F.count_if(F.col("faults") > 0).over(
        date_window.rangeBetween(1, 1)
    )
    latest_date = global_aggregate(daily_df.filter("reading_count > 0"), F.max("date"))
    return daily_df.select(
        *stats_df.columns,
        F.try_divide("avg_vibration", baseline_vibration).alias("vibration_ratio"),
        "warning_count",
        F.sum("faults")
        .over(date_window.rangeBetween(1 - HISTORY_DAYS, 0))
        .alias("faults_7d"),
        F.when(F.col("date") < latest_date, fault_next_day.cast("int")).alias(
            "fault_next_day"
        ),
    ).filter("reading_count > 0")
