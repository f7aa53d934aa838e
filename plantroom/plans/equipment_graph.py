"""Jobs that run diagnostics on a warehouse's equipment graph and publish it as node and edge tables."""

from pyspark.sql import DataFrame, SparkSession

from plantroom.operators.hierarchy import Hierarchy
from plantroom.session import run_concurrently
from plantroom.sources.layout import write_clustered
from plantroom.sources.warehouse import Warehouse


def load_hierarchy(spark: SparkSession, warehouse_root: str) -> Hierarchy:
    """Load the equipment graph from a warehouse's asset dimension."""
    return Hierarchy(Warehouse(spark, warehouse_root).table("dim_asset"))


def diagnose_hierarchy(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Return the attributes, relationships, impact and hierarchy defects of every asset in a warehouse."""
    return load_hierarchy(spark, warehouse_root).diagnostics()


def publish_graph(hierarchy: Hierarchy, target: str) -> DataFrame:
    """Overwrite the ``nodes`` and ``edges`` tables and return their row counts. Edges are sorted by parent."""
    nodes, edges = run_concurrently(
        hierarchy.nodes().sparkSession,
        lambda: write_clustered(
            hierarchy.nodes(), ["asset_id"], f"{target}/nodes", "overwrite"
        ),
        lambda: write_clustered(
            hierarchy.edges(), ["parent_id", "child_id"], f"{target}/edges", "overwrite"
        ),
    )
    elements = nodes.selectExpr("true AS is_node").union(edges.selectExpr("false"))
    return elements.selectExpr(
        "count_if(is_node) AS node_count", "count_if(NOT is_node) AS edge_count"
    )
