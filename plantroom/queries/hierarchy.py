"""Queries for the equipment graph and asset dependencies."""

from pyspark.sql import DataFrame, SparkSession

from plantroom.operators import consumption, faults, star
from plantroom.operators.hierarchy import Hierarchy, list_assets_by_site
from plantroom.plans.equipment_graph import diagnose_hierarchy, publish_graph
from plantroom.scratch import session_folder
from plantroom.sources.raw_tables import RawTables
from plantroom.sources.warehouse import Warehouse


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one graph node per asset, with its attributes."""
    return _load_hierarchy(spark, folder).nodes()


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parent-to-child edges whose parent is a registered asset."""
    return _load_hierarchy(spark, folder).edges()


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the graph as node and edge tables and return their row counts."""
    return publish_graph(_load_hierarchy(spark, folder), session_folder(spark, "graph"))


def assets_under_site(spark: SparkSession, folder: str) -> DataFrame:
    """List each site's assets in registry order."""
    return list_assets_by_site(RawTables(spark, folder).assets)


def parent_and_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct parent and children of each asset."""
    return _load_hierarchy(spark, folder).parent_and_children()


def orphan_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find registered assets that are missing a site or a building."""
    return _load_hierarchy(spark, folder).orphans()


def disconnected_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets that have a location but no edges to other equipment."""
    return _load_hierarchy(spark, folder).disconnected()


def downstream_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's descendants, which would lose service if it failed."""
    return _load_hierarchy(spark, folder).downstream()


def hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's root, depth and full path in the hierarchy."""
    return _load_hierarchy(spark, folder).paths()


def hierarchy_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets that are part of a cycle in the hierarchy."""
    return _load_hierarchy(spark, folder).cycles()


def equipment_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's connected component, with its size and the number of sites it spans."""
    return _load_hierarchy(spark, folder).systems()


def hierarchy_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the asset dimension and run the hierarchy diagnostics job on it."""
    root = session_folder(spark, "warehouse")
    Warehouse(spark, root).write_tables(
        {"dim_asset": star.dim_asset(RawTables(spark, folder).assets)}
    )
    return diagnose_hierarchy(spark, root)


def subtree_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total energy consumption of each asset's subtree."""
    tables = RawTables(spark, folder)
    return consumption.compute_subtree_energy(tables.readings, Hierarchy(tables.assets))


def fault_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each fault to the recent upstream fault that is its likely root cause."""
    tables = RawTables(spark, folder)
    return faults.find_fault_root_causes(tables.events, Hierarchy(tables.assets))


def _load_hierarchy(spark: SparkSession, folder: str) -> Hierarchy:
    return Hierarchy(RawTables(spark, folder).assets)
