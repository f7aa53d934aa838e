"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from plantroom.cli import get_builtin_queries
from plantroom.operators.relational import lookup
from plantroom.session import settings


def get_executed_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan")[0]


def test_skew_join_applies_between_aggregates_and_joins_on_same_key(spark, capsys):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    means_df = skewed_df.groupBy("key").avg("value")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        matched_df = lookup(
            skewed_df, spark.range(90_000).toDF("key"), ["key"], "left_semi"
        )
        plan = get_executed_plan(
            lookup(matched_df, means_df, ["key"])
            .groupBy("key")
            .max("value", "avg(value)"),
            capsys,
        )
    assert plan.count("skew=true") == 2


@pytest.mark.parametrize(
    "name",
    [
        "top_energy_assets",
        "agg_site_metrics",
        "fact_energy",
        "sensor_series",
        "missing_value_fill",
    ],
)
def test_telemetry_is_scanned_and_parsed_once_in_jvm(
    spark, sample_folder, capsys, name
):
    plan = get_executed_plan(get_builtin_queries()[name](spark, sample_folder), capsys)
    assert plan.count("raw_telemetry") == 1
    assert len(re.findall(r"RLIKE\(power_consumption", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["top_energy_assets", "silent_assets", "agg_hourly_energy", "agg_asset_metrics"],
)
def test_readings_are_aggregated_before_non_broadcast_registry_join(
    spark, sample_folder, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            get_builtin_queries()[name](spark, sample_folder)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
    scan_ancestors = []
    while plan.children().nonEmpty():
        scan_ancestors.append(plan.simpleString(99))
        children = (
            plan.children().apply(index) for index in range(plan.children().size())
        )
        plan = next(
            child for child in children if "power_consumption" in child.treeString()
        )
    first_join_or_aggregate = next(
        node
        for node in scan_ancestors[::-1]
        if re.match(r"Join|Aggregate.*(sum|max)\(", node)
    )
    assert first_join_or_aggregate.startswith("Aggregate")


def test_quality_check_prunes_unused_columns(spark, sample_folder, capsys):
    plan = get_executed_plan(
        get_builtin_queries()["invalid_timestamp_rows"](spark, sample_folder), capsys
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<ingest_seq:bigint,ts:string,asset_id:string>"
    }
