"""Fleet-wide summaries of the cleaned feeds that need little aggregation state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import MEASURES
from plantroom.functions.clock import utc_date
from plantroom.operators.relational import lookup, global_aggregate

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGE_FAN_IN = 256


def estimate_active_sensors(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct sensor count per site and day. Rows with a null site or date are totals.

    One HyperLogLog sketch of ``2**precision`` registers is built per site and day, and the totals are
    unions of those sketches. The default precision has a standard error of 0.8%.
    """
    daily_sensors = (
        readings.select("site_id", utc_date().alias("date"), "sensor_id")
        .dropna()
        .distinct()
    )
    sketches = daily_sensors.groupBy("site_id", "date").agg(
        F.hll_sketch_agg("sensor_id", precision).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("site_id", "date").agg(estimate.alias("active_sensors"))


def estimate_measure_percentiles(
    readings: DataFrame, assets: DataFrame, sketch_size: int = 4096
) -> DataFrame:
    """Estimate percentiles of each measure per asset type, with an exact ``value_count``.

    KLL sketches of the default ``sketch_size`` have a rank error within 0.07% at 99% confidence. They are
    merged in two stages, so that no single task has to merge the sketches from every partition.
    """
    enriched = lookup(readings, assets.select("asset_id", "asset_type"), ["asset_id"])
    sketches = (
        enriched.withColumn("share", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("asset_type", "share")
        .agg(
            *(
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in MEASURES
            )
        )
        .unpivot("asset_type", list(MEASURES), "measure", "sketch")
        .groupBy("asset_type", "measure")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    non_empty = sketches.withColumn(
        "value_count", F.kll_sketch_get_n_double("sketch")
    ).filter("value_count > 0")
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in PERCENTILES.items()
    }
    return non_empty.withColumns(estimates).drop("sketch")


def find_frequent_messages(events: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return messages whose relative frequency among non-null messages is at least ``min_support``.

    Partial aggregation combines frequent messages before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = (
        events.filter("message IS NOT NULL")
        .groupBy("message")
        .agg(F.count("*").alias("estimated_count"))
    )
    return counts.filter(
        F.col("estimated_count")
        >= global_aggregate(counts, F.expr(f"sum(estimated_count) * {min_support}BD"))
    )
