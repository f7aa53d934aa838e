"""Write the three fact tables partitioned by period and site, so queries can prune on either."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.schemas import STAR_TABLES
from plantroom.session import run_concurrently
from plantroom.sources.layout import PartitionedFact


def write_partitioned_facts(
    readings: DataFrame, events: DataFrame, target: str, grain: str = "day"
) -> dict[str, PartitionedFact]:
    """Overwrite the fact tables under ``target``, partitioned by ``day`` or ``month``.

    The two reading fact tables are also partitioned by site, and each scans ``readings`` once.
    """
    spark = readings.sparkSession

    def write_fact(name: str, source: DataFrame) -> PartitionedFact:
        df = source.selectExpr(
            *(
                column
                for column in STAR_TABLES[name].columns
                if column in source.columns
            )
        )
        fact = PartitionedFact(spark, target, name, df.schema, grain)
        fact.replace(df)
        return fact

    sources = {
        "fact_telemetry": readings,
        "fact_energy": readings,
        "fact_event": events,
    }
    return dict(
        zip(
            sources,
            run_concurrently(
                spark, *(partial(write_fact, *source) for source in sources.items())
            ),
        )
    )


def summarize_partitions(facts: Mapping[str, PartitionedFact]) -> DataFrame:
    """Return the row count and timestamp range of every stored partition."""

    def read_fact(name: str) -> DataFrame:
        df = facts[name].read()
        site_expr = "site_id" if "site_id" in df.columns else "string(NULL) AS site_id"
        return df.selectExpr(f"'{name}' AS table_name", "date", site_expr, "ts")

    return (
        reduce(DataFrame.union, map(read_fact, facts))
        .groupBy("table_name", "date", "site_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
