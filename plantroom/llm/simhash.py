"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. A table of distances to many pivots therefore prunes most pairs,
and only the remaining candidates are verified. Pivot distances cluster around 32 and cannot partition
a large corpus, so tables are built per bucket (the ``cell`` column): the fingerprints that agree on some
blocks of bits, chosen so that every near-duplicate pair shares a bucket. There are no false negatives,
and tasks return a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plantroom.llm.arrays import ranges, slices_by_size, rebatch_by_key
from plantroom.llm.components import min_over_component, union_edges
from plantroom.llm.runtime import (
    Batches,
    map_batches,
    quoted,
    unique_column_name,
    stored,
    make_text_udf,
    sanitize_text,
)
from plantroom.operators.relational import lookup

SHINGLE_SEED = 42

# Fixed pivot fingerprints in groups of eight, so that a group's distances pack into one 64-bit word.
PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64
).reshape(-1, 8)

# A row's side in a tile comparison: the first tile, both (a tile compared with itself), or the second tile.
_FIRST, _BOTH, _SECOND = -1, 0, 1


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, its connected component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts
    have fingerprint 0 and are matched like any other. Rows with a null or duplicate id are grouped by their
    own text; a group with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input returns no rows. ``tile_rows`` bounds the size of each comparison and does not affect the result.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    groups_df = lookup(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance, tile_rows),
        ["node"],
    )
    return groups_df.selectExpr(
        "doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row content.
    """
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs_df, shingle_words), max_distance, tile_rows
    )
    key_col = unique_column_name(docs_df, "identity")
    rank_col = unique_column_name(docs_df, "place")
    keep_keys_df = representatives_df.filter("node = leader.node").selectExpr(
        "concat_ws(' ', leader.doc_id, leader.text_hash) AS leader"
    )
    tiebreaker = F.to_json(
        F.struct(*(quoted(name) for name in docs_df.columns if name != "text"))
    )
    # Duplicate rows are pruned map-side before the shuffle, which the join then reuses.
    keyed_df = docs_df.withColumn(
        key_col, F.concat_ws(" ", "doc_id", F.xxhash64("text"))
    )
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    deduped_df = ranked_df.filter(F.col(rank_col) == 1).join(
        keep_keys_df, F.col(key_col) == keep_keys_df.leader, "left_semi"
    )
    return deduped_df.drop(key_col, rank_col)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by a per-bit majority vote over its shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text shorter than ``shingle_words`` words forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def build_bucket_masks(
    n_fingerprints: int, max_distance: int, bucket_rows: int = 256
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Bits are assigned to blocks round-robin, and each mask omits ``max_distance`` blocks. Larger corpora
    get more blocks, hence wider masks, which keeps the typical bucket size near or below ``bucket_rows``.
    """
    n_blocks = max_distance + 1
    while n_blocks < max_distance + 4 and n_fingerprints > bucket_rows * 2 ** (
        64 * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = make_text_udf(docs_df.sparkSession, hash_texts, "long")(
        sanitize_text().cast("binary")
    )
    return stored(
        docs_df.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint.alias("node")
        )
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return the group representative for each distinct fingerprint. Fingerprints are deduplicated before comparison."""
    representative = F.expr(
        "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash, node)) AS leader"
    )
    nodes_df = stored(fingerprints_df.groupBy("node").agg(representative))
    comparisons_df = _assign_comparison_buckets(
        nodes_df, build_bucket_masks(nodes_df.count(), max_distance), tile_rows
    )
    sorted_df = comparisons_df.repartition("comparison").sortWithinPartitions(
        "comparison", "part"
    )
    edges_df = map_batches(
        sorted_df,
        partial(_find_spanning_edges, max_distance=max_distance),
        "node long, parent long",
    )
    return min_over_component(nodes_df, edges_df, "leader")


def _assign_comparison_buckets(
    nodes_df: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Assign each fingerprint to its buckets. Skewed buckets are split into tiles, which are compared pairwise."""
    bucket_keys = F.array(
        *(F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    bucketed_df = nodes_df.select("node", F.explode(bucket_keys).alias("cell"))
    skewed_df = (
        bucketed_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    tiled_df = lookup(bucketed_df, stored(skewed_df), ["cell"], "left").selectExpr(
        "node",
        "cell",
        "pmod(xxhash64(node), coalesce(tiles, 1)) AS tile",
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS other",
    )
    return tiled_df.selectExpr(
        "xxhash64(cell, least(tile, other), greatest(tile, other)) AS comparison",
        "tinyint(sign(tile - other)) AS part",
        "node",
    )


def _find_spanning_edges(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "comparison"):
        nodes = batch["node"].to_numpy()
        fingerprints, roots = nodes.view(np.uint64), np.arange(len(nodes))
        pivot_distances = [
            np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.uint64).ravel()
            for pivots in PIVOTS
        ]
        for left, right in _iter_candidate_pairs(
            batch["comparison"].to_numpy(), batch["part"].to_numpy()
        ):
            for distances in pivot_distances:
                lower_bounds = np.abs(
                    distances[left].view(np.int8) - distances[right].view(np.int8)
                )
                is_candidate = (lower_bounds > max_distance).view(np.uint64) == 0
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_edges(roots, left[is_match], right[is_match])
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _iter_candidate_pairs(
    comparison_ids: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs for pivot filtering, in batches of bounded size."""
    row_idx = np.arange(len(sides))
    first_tile_ends = np.minimum.accumulate(
        np.where(sides == _FIRST, len(row_idx), row_idx)[::-1]
    )[::-1]
    starts = np.where(sides == _BOTH, row_idx + 1, first_tile_ends)
    pair_counts = np.where(
        sides == _SECOND,
        0,
        np.searchsorted(comparison_ids, comparison_ids, "right") - starts,
    ).clip(0)
    for row_slice in slices_by_size(pair_counts, 1 << 17):
        yield np.repeat(row_idx[row_slice], pair_counts[row_slice]), ranges(
            starts[row_slice], pair_counts[row_slice]
        )
