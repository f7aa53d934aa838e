"""Distributed connected components for edge tables of any size."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.llm.arrays import chunk_by_size
from plantroom.llm.runtime import Batches, map_batches, stored
from plantroom.operators.relational import lookup


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into the union-find array ``roots``, which maps each index to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, parent)`` of type long.

    The root nodes themselves get no row. Two steps alternate: each task contracts a bounded chunk of
    edges into stars, then joins hook the stars together and halve their path lengths. Neither step adds
    edges or collects a node's neighbours, so a giant component is distributed like any other.
    """
    edges = stored(edges.select("node", "parent").filter("node != parent"))
    while True:
        num_tasks = max(1, ceil(edges.count() / links_per_task))
        contract = partial(_contract_edges, limit=links_per_task)
        stars = stored(
            map_batches(edges.coalesce(num_tasks), contract, "node long, parent long")
        )
        if num_tasks == 1 or _are_stars_disjoint(stars):
            return stars
        edges = stored(_hook_to_min_parent(stars))


def min_over_component(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with its minimum over each node's component. Expects one row per ``node``."""
    nodes_with_root = lookup(nodes, connected_components(edges), ["node"], "left")
    nodes_with_root = nodes_with_root.withColumn("parent", F.coalesce("parent", "node"))
    minima = nodes_with_root.groupBy("parent").agg(F.min(column).alias(column))
    return lookup(nodes_with_root.drop(column), stored(minima), ["parent"]).drop(
        "parent"
    )


def _contract_edges(batches: Batches, limit: int) -> Batches:
    for edges in map(pa.Table.from_batches, chunk_by_size(batches, limit)):
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, endpoints[: len(edges)], endpoints[len(edges) :])
        is_leaf = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    memberships = stars.selectExpr("stack(2, node, 1, parent, 0) AS (member, is_leaf)")
    return (
        memberships.groupBy("member")
        .agg(F.expr("sum(is_leaf) + max(1 - is_leaf) AS stars"))
        .filter("stars > 1")
        .isEmpty()
    )


def _hook_to_min_parent(stars: DataFrame) -> DataFrame:
    """Point each node at its smallest parent's smallest parent, and rewire its other edges to connect the parents."""
    min_parents = stored(stars.groupBy("node").agg(F.min("parent").alias("lowest")))
    joined = lookup(
        lookup(stars, min_parents, ["node"]),
        min_parents.toDF("parent", "above"),
        ["parent"],
        "left",
    )
    rewired_edges = joined.selectExpr(
        "if(parent = lowest, node, lowest) AS one", "coalesce(above, parent) AS other"
    )
    oriented_edges = rewired_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    return oriented_edges.filter("node != parent").distinct()
