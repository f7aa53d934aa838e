"""Exact near-duplicate vector detection using tiled cosine similarity with PCA-based pruning.

Unit vectors are rotated onto their principal axes, which preserves cosines and concentrates most of each dot
product in the leading dimensions. A tile of dot products is accumulated a few dimensions at a time. The
remaining contribution is bounded by the product of the suffix norms, so rows and columns are pruned as soon as
they cannot reach the threshold. Tiles are partitioned along the first axis, and tiles too far apart on it are
never compared. For isotropic data, the cost is still quadratic in the number of vectors per label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantroom.llm.components import min_over_component, union_edges
from plantroom.llm.runtime import Batches, make_arrow_udf, map_batches, stored
from plantroom.operators.relational import lookup

_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_BINS_PER_UNIT = 512
_BLOCK_ROWS = 256
# Split a label even if it would fit in fewer tiles, so that several tasks can process it in parallel.
_MIN_TILES = 6
_MIN_TILE_SIZE = 1024
# Well above the rounding error from rotation. Pairs this close to the threshold are rechecked on the original vectors.
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, tile_values: int = 1 << 21
) -> DataFrame:
    """Link rows ``(vec_id, embedding, label)`` with the same label and dimension and cosine similarity >= ``threshold``.

    For each row, returns ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether that id is its own). Rows are never linked
    if the label is null or the vector is null, empty, zero or has a null or non-finite element. Duplicate rows
    link to each other. A row with a null id links as usual but is never kept. Other columns are ignored, and
    empty input returns no rows. Each task holds two tiles of up to ``tile_values`` vector elements; larger
    tiles reduce shuffle volume.
    """
    input_df = vectors.select("vec_id", "label", "embedding")
    grouped = input_df.filter(_VALID_VECTOR_FILTER).groupBy("label", "embedding")
    points = stored(
        grouped.agg(
            F.min("vec_id").alias("component_id"), F.count("*").alias("copies")
        ).withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    )
    edges = stored(
        _compare_tiles(points, compute_principal_axes(points), threshold, tile_values)
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    component_ids = min_over_component(
        points.select("node", "component_id"), edges, "component_id"
    )
    point_results = points.drop("component_id").join(
        component_ids.join(degrees, "node", "left"), "node"
    )
    return (
        lookup(input_df, point_results, ["label", "embedding"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def compute_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as orthonormal columns, by decreasing eigenvalue.

    The moments are not centred, because the axes must preserve dot products. Only vectors of the most common
    dimension are used. Other vectors are compared without rotation, which prunes less but finds the same pairs.
    """
    most_common = (
        points.groupBy("dimensions")
        .count()
        .orderBy(F.desc("count"), "dimensions")
        .first()
    )
    dim = most_common.dimensions if most_common else 1

    def sum_second_moments(batches: Batches) -> Batches:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"entry": np.arange(total.size), "moment": total.ravel()})

    embeddings = points.filter(F.col("dimensions") == dim).select("embedding")
    sums = (
        map_batches(embeddings, sum_second_moments, "entry long, moment double")
        .groupBy("entry")
        .sum("moment")
        .toArrow()
    )
    matrix = np.zeros(dim * dim)
    matrix[sums[0].to_numpy()] = sums[1].to_numpy()
    return np.linalg.eigh(matrix.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def _compare_tiles(
    points: DataFrame, axes: np.ndarray, threshold: float, tile_values: int
) -> DataFrame:
    """For each tile pair, return every linked point with its linked row count and its parent in a spanning forest."""
    spark = points.sparkSession
    first_axis = axes[:, 0].copy()
    broadcast_axes = spark.sparkContext.broadcast(axes)

    def compute_bins(embeddings: pa.Array) -> pa.Array:
        projections = np.zeros(len(embeddings))
        matches_dim = embeddings.value_lengths().to_numpy() == len(first_axis)
        if matches_dim.any():
            projections[matches_dim] = (
                _l2_normalize(_to_scaled_matrix(embeddings.filter(matches_dim)))
                @ first_axis
            )
        return pa.array(np.floor(projections * _BINS_PER_UNIT).astype(np.int64))

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _find_similarity_edges(
            tile_pair.sort_by("in_second"), broadcast_axes.value, threshold
        )

    binned = stored(
        points.withColumn(
            "slab", make_arrow_udf(spark, compute_bins, "long")("embedding")
        )
    )
    tiled = _assign_tiles(binned, sqrt(max(0.0, 2 - 2 * threshold)), tile_values)
    tile_pairs = tiled.groupBy("label", "dimensions", "first_tile", "second_tile")
    return tile_pairs.applyInArrow(
        compare_tile_pair, "node long, parent long, links long"
    )


def _assign_tiles(points: DataFrame, radius: float, tile_values: int) -> DataFrame:
    """Assign each point a tile by its first-axis bin (``slab``), and replicate it for each tile within ``radius``.

    The window functions run on one row per bin. A large bin is salted across as many tiles as it fills.
    """
    bin_keys = ["label", "dimensions", "slab"]
    bin_radius = ceil(radius * _BINS_PER_UNIT) + 1
    window = Window.partitionBy("label", "dimensions").orderBy("slab")

    def count_rows_up_to(offset: int):
        return F.coalesce(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    bounds = {
        "before": count_rows_up_to(-1),
        "too_low": count_rows_up_to(-bin_radius - 1),
        "in_reach": count_rows_up_to(bin_radius),
    }
    target_tile_rows = F.greatest(
        F.ceil(count_rows_up_to(Window.unboundedFollowing) / _MIN_TILES),
        F.lit(_MIN_TILE_SIZE),
    )
    bounds["tile_rows"] = F.least(
        target_tile_rows, F.ceil(tile_values / F.col("dimensions"))
    )
    tiled = lookup(
        points, stored(points.groupBy(*bin_keys).count().withColumns(bounds)), bin_keys
    ).selectExpr(
        "*",
        f"(before + pmod(xxhash64(node), count)) DIV tile_rows AS tile",
        f"explode(sequence(too_low DIV tile_rows, (in_reach - 1) DIV tile_rows)) AS other",
    )
    return tiled.selectExpr(
        *("label", "dimensions", "node", "copies", "embedding"),
        "least(tile, other) AS first_tile",
        "greatest(tile, other) AS second_tile",
        "tile > other AS in_second",
    )


def _find_similarity_edges(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    num_points = len(tile_pair)
    tile = _Tile.of(_to_scaled_matrix(tile_pair["embedding"].combine_chunks()), axes)
    first_tile_size = num_points - int(tile_pair["in_second"].to_numpy().sum())
    is_same_tile = tile_pair["first_tile"][0] == tile_pair["second_tile"][0]
    roots = np.arange(num_points)
    degrees = np.zeros(num_points, np.int64)
    for rows in _iter_index_blocks(0, first_tile_size):
        for columns in _iter_index_blocks(
            rows[0] if is_same_tile else first_tile_size, num_points
        ):
            left, right = tile.close_pairs(rows, columns, threshold)
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_edges(roots, left, right)
    return pa.table({"node": nodes, "parent": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


@dataclass(frozen=True)
class _Tile:
    """The original vectors, plus a slice of rotated coordinates and the suffix norms for each pruning step."""

    vectors: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "_Tile":
        dim = vectors.shape[1]
        rotated = (
            _l2_normalize(vectors) @ axes
            if dim == len(axes)
            else _l2_normalize(vectors)
        )
        bounds = [0, *(1 << power for power in range(4, (dim - 1).bit_length())), dim]
        steps = [
            (rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in pairwise(bounds)
        ]
        return cls(vectors, steps)

    def close_pairs(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with row < column whose cosine similarity is at least ``threshold``."""
        products = np.where(rows[:, None] < columns, 0.0, -np.inf)
        for coordinates, suffix_norms in self.steps:
            products += coordinates[rows] @ coordinates[columns].T
            is_candidate = (
                products + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= threshold - _ROUNDING_TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            products = products[row_mask][:, column_mask]
            if not products.size:
                return rows, columns
        indices = np.nonzero(products >= threshold - _ROUNDING_TOLERANCE)
        left = rows[indices[0]]
        right = columns[indices[1]]
        cosines = products[indices]
        near_threshold = cosines < threshold + _ROUNDING_TOLERANCE
        u = self.vectors[left[near_threshold]]
        v = self.vectors[right[near_threshold]]
        cosines[near_threshold] = np.vecdot(u, v) / np.sqrt(
            np.vecdot(u, u) * np.vecdot(v, v)
        )
        return left[cosines >= threshold], right[cosines >= threshold]


def _iter_index_blocks(start: int, end: int) -> Iterator[np.ndarray]:
    return (
        np.arange(offset, min(offset + _BLOCK_ROWS, end))
        for offset in range(start, end, _BLOCK_ROWS)
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
