"""Convert reading timestamps to each site's local time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.functions.clock import hour_of_day, utc_date
from plantroom.operators.relational import lookup


def with_local_time(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``zone_used``, ``local_date`` and ``local_hour`` using the time zone of each reading's site.

    ``sites`` has one row per ``site_id`` with its ``timezone``. Falls back to UTC if the site is
    missing or its time zone is not an IANA area/location name.
    """
    timezones_sql = ", ".join(
        f"'{name}'" for name in _get_timezone_names(sites.sparkSession)
    )
    site_timezones = sites.filter(f"timezone IN ({timezones_sql})").selectExpr(
        "site_id", "timezone AS zone_used"
    )
    return (
        lookup(readings, site_timezones, ["site_id"], "left")
        .fillna({"zone_used": "UTC"})
        .withColumn("_wall_clock", F.from_utc_timestamp("ts", F.col("zone_used")))
        .withColumns(
            {
                "local_date": utc_date("_wall_clock"),
                "local_hour": hour_of_day("_wall_clock"),
            }
        )
        .drop("_wall_clock")
    )


def _get_timezone_names(spark: SparkSession) -> list[str]:
    """List area/location time zones from the JVM, since it does the conversion. Excludes non-IANA SystemV aliases."""
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return sorted(
        name for name in names if "/" in name and not name.startswith("SystemV/")
    )
