"""Energy consumption aggregates and spike detection. All operators take clean readings or the power fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.functions.clock import utc_date
from plantroom.functions.energy import (
    EXACT_POWER,
    POWER_REMAINDER,
    READING_HOURS,
    energy_kwh,
    exact_energy_kwh,
    rounded_quotient,
)
from plantroom.operators.hierarchy import Hierarchy
from plantroom.operators.relational import lookup
from plantroom.operators.zones import with_local_time
from plantroom.scratch import materialize


def top_energy_assets(
    readings: DataFrame,
    assets: DataFrame,
    count: int = 10,
    reading_hours: float = READING_HOURS,
) -> DataFrame:
    """Return the top ``count`` registered assets by energy rounded to two decimals. Ties go to the lower asset id."""
    totals = readings.groupBy("asset_id").agg(
        F.round(exact_energy_kwh(reading_hours), 2).alias("energy")
    )
    sort_order = [F.desc("energy"), F.asc("asset_id")]
    top_assets = totals.join(assets, "asset_id").orderBy(*sort_order).limit(count)
    return top_assets.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
        "asset_id",
        "asset_name",
        "asset_type",
        "site_id",
        F.col("energy").cast("double").alias("total_energy_kwh"),
    )


def compute_daily_site_energy(
    readings: DataFrame, reading_hours: float = READING_HOURS, exact: bool = False
) -> DataFrame:
    """Compute unrounded energy per site and UTC day with readings, as a decimal if ``exact`` is true."""
    energy = exact_energy_kwh(reading_hours) if exact else energy_kwh(reading_hours)
    site_readings = readings.filter("site_id IS NOT NULL")
    return site_readings.groupBy("site_id", utc_date().alias("date")).agg(
        energy.alias("energy_kwh")
    )


def compute_avg_daily_site_energy(
    readings: DataFrame, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Average each site's energy over its days with readings, to two decimals. Partial days count as full days."""
    daily_energy = compute_daily_site_energy(readings, reading_hours, exact=True)
    avg_energy = rounded_quotient(F.sum("energy_kwh"), F.count("*"))
    return daily_energy.groupBy("site_id").agg(avg_energy.alias("avg_daily_energy_kwh"))


def find_site_energy_spikes(
    readings: DataFrame, factor: float = 1.5, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Return days on which a site used more than ``factor`` times the energy of its previous day with readings.

    The comparison uses summed power at full precision; only the output values are rounded.
    """
    by_site_day = readings.filter("site_id IS NOT NULL").groupBy(
        "site_id", utc_date().alias("detection_date")
    )
    daily_power = by_site_day.agg(
        F.expr(
            f"struct(sum({EXACT_POWER}) AS exact, sum({POWER_REMAINDER}) AS rest) AS now"
        )
    )
    with_previous = daily_power.withColumn(
        "before",
        F.lag("now").over(Window.partitionBy("site_id").orderBy("detection_date")),
    )
    current, previous = (
        F.expr(f"double({name}.exact) + {name}.rest") for name in ("now", "before")
    )
    excess = F.expr(
        f"double(now.exact - before.exact * {factor}BD) + (now.rest - before.rest * {factor}D)"
    )
    # The percentage increase from a near-zero baseline can overflow a decimal, so that case uses doubles.
    exact_pct_increase = rounded_quotient(
        F.expr("(now.exact - before.exact) * 100"), F.col("before.exact")
    )
    pct_increase = F.when(previous >= 1e-4, exact_pct_increase).otherwise(
        F.round(100 * (current - previous) / previous, 2)
    )
    return with_previous.filter((previous > 0) & (excess > 0)).select(
        "site_id",
        "detection_date",
        F.expr(
            f"double(round(before.exact * {reading_hours}BD, 2)) AS previous_day_energy_kwh"
        ),
        F.expr(
            f"double(round(now.exact * {reading_hours}BD, 2)) AS current_day_energy_kwh"
        ),
        pct_increase.alias("percentage_increase"),
    )


def compute_local_day_site_energy(
    readings: DataFrame, sites: DataFrame, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Compute energy per site and calendar day in the site's local time zone."""
    local_readings = with_local_time(readings.filter("site_id IS NOT NULL"), sites)
    return local_readings.groupBy("site_id", "local_date", "zone_used").agg(
        F.count("*").alias("reading_count"),
        energy_kwh(reading_hours).alias("energy_kwh"),
    )


def compute_energy_rollup(
    readings: DataFrame, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Roll up monthly energy at the ``asset``, ``building``, ``site`` and ``total`` levels.

    Each row includes its share of the parent total. Readings without a site or building form their own
    null-keyed groups; use ``level`` to distinguish these from subtotals.
    """
    group_keys = ["month_start", "site_id", "building_id", "asset_id"]
    per_asset = (
        readings.withColumn("month_start", F.trunc(utc_date(), "month"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("reading_count"),
            energy_kwh(reading_hours).alias("energy_kwh"),
        )
    )
    rollup = materialize(
        per_asset.groupingSets(
            [group_keys[:size] for size in (4, 3, 2, 1)], *group_keys
        ).agg(
            F.bit_count(F.grouping_id()).alias("height"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("energy_kwh").alias("energy_kwh"),
        )
    )
    parents = rollup.filter("height > 0").selectExpr(
        "month_start",
        "height - 1 AS height",
        "site_id AS parent_site",
        "building_id AS parent_building",
        "energy_kwh AS parent_kwh",
    )
    children = rollup.selectExpr(
        "*",
        "if(height < 2, site_id, NULL) AS parent_site",
        "if(height < 1, building_id, NULL) AS parent_building",
    )
    return lookup(
        children,
        parents,
        ["month_start", "height", "parent_site", "parent_building"],
        "left",
    ).selectExpr(
        "month_start",
        "array('asset', 'building', 'site', 'total')[height] AS level",
        *group_keys[1:],
        "reading_count",
        "energy_kwh",
        "try_divide(energy_kwh, parent_kwh) AS share_of_parent",
    )


def compute_subtree_energy(
    readings: DataFrame, hierarchy: Hierarchy, reading_hours: float = READING_HOURS
) -> DataFrame:
    """Compute each asset's own energy, plus the count and total energy of its downstream assets."""
    asset_energy = readings.groupBy("asset_id").agg(
        energy_kwh(reading_hours).alias("energy_kwh")
    )
    node_metrics = materialize(
        hierarchy.nodes()
        .selectExpr("asset_id", "1L AS assets")
        .join(asset_energy, "asset_id", "left")
        .fillna(0)
    )
    return hierarchy.downstream_totals(node_metrics).selectExpr(
        "asset_id",
        "energy_kwh AS own_energy_kwh",
        "downstream_assets",
        "downstream_energy_kwh",
    )
