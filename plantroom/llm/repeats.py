"""Exact substring deduplication of a corpus using sharded suffix arrays.

Texts are split into segments and partitioned by anchor, so identical windows land in the same shard.
Duplicate segments, identified by a 128-bit digest, are counted before any shuffle and sorted only once.
A segment whose anchor has no other distinct segment needs no sorting. The rest go to shards, where
external induced sorting finds their repeated windows in bounded memory. Segments of a skewed anchor
are split recursively with longer anchors until the skew is resolved.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.llm import segments
from plantroom.llm.arrays import chunk_by_size
from plantroom.llm.repeat_shard import find_repeated_ranges
from plantroom.llm.runtime import Batches, map_batches, stored, make_text_udf
from plantroom.llm.spill import Scratch
from plantroom.operators.relational import lookup
from plantroom.scratch import temporary_folder

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RANGES_SCHEMA = pa.schema(
    {"digest": pa.binary(), "before": pa.int32(), "after": pa.int32()}
)


@dataclass(frozen=True)
class ResourceLimits:
    """Partitioning and memory limits. None of them affects the result."""

    shard_bytes: int = 8 << 20
    # Maximum items a priority queue holds in memory before spilling to shared storage.
    memory_items: int = 100_000
    # Skew threshold: if an anchor has more distinct segments than this, they are split again.
    crowded_anchor: int = 20_000


def remove_repeated_substrings(
    docs_df: DataFrame, window: int = 400, limits: ResourceLimits = ResourceLimits()
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal ``removed`` spans
    as ``(start, end)``, and the ``kept`` bytes, where a removal may have split a multi-byte character.
    All occurrences are removed, including overlapping ones, and matches never cross document boundaries.
    Nothing is removed from null or short texts. Duplicate rows count as repeats of each other, null ids
    get no special handling, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    texts_df = docs_df.selectExpr("doc_id", "binary(coalesce(text, '')) AS data")
    texts_df = texts_df.withColumn(
        "key",
        F.expr(
            "unhex(left(sha2(concat(binary(xxhash64(doc_id) || ' '), data), 256), 32))"
        ),
    )
    spans_df = _find_repeated_spans(
        texts_df.selectExpr("key", "data", "1L AS copies"),
        window,
        ceil(window * 0.75),
        limits,
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    remove_spans_udf = make_text_udf(
        docs_df.sparkSession,
        _remove_spans,
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    result_df = lookup(texts_df, stored(doc_spans_df), ["key"], "left").withColumn(
        "result", remove_spans_udf("data", "spans")
    )
    return result_df.selectExpr("doc_id", "bigint(length(data)) AS n_bytes", "result.*")


def _find_repeated_spans(
    texts_df: DataFrame, window: int, choices: int, limits: ResourceLimits
) -> DataFrame:
    """Return the ``(key, start, end)`` spans covered by repeated windows in ``(key, data, copies)`` rows."""
    with temporary_folder(texts_df.sparkSession, "repeats") as folder:
        segment_func = partial(segments.cut_segments, window=window, choices=choices)
        segments_df = stored(
            map_batches(texts_df, segment_func, segments.SCHEMA), f"{folder}/cuts"
        )
        duplicates_df, candidates_df = _classify_segments(segments_df, folder)
        is_skewed = F.col("rivals") > limits.crowded_anchor
        stats = candidates_df.agg(
            F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("length")))
        ).first()

        ranges_df = duplicates_df.selectExpr("digest", "0 AS before", "0 AS after")
        if stats[1]:
            unskewed_df = stored(
                _join_segment_bytes(candidates_df.filter(~is_skewed), texts_df),
                f"{folder}/sortable",
            )
            sharded_df = unskewed_df.repartition(
                ceil(stats[1] / limits.shard_bytes), "anchor"
            )
            search_func = partial(
                _search_shard,
                window=window,
                folder=folder,
                memory_items=limits.memory_items,
            )
            matches_df = map_batches(
                sharded_df, search_func, "digest binary, before int, after int"
            )
            ranges_df = ranges_df.unionByName(stored(matches_df, f"{folder}/found"))
        if stats[0]:
            skewed_df = stored(
                _join_segment_bytes(candidates_df.filter(is_skewed), texts_df),
                f"{folder}/crowd",
            )
            skewed_df = skewed_df.selectExpr("digest AS key", "data", "1L AS copies")
            subspans_df = _find_repeated_spans(
                skewed_df, window, max(1, choices // 8), limits
            )
            subspans_df = subspans_df.join(
                skewed_df.selectExpr("key", "length(data) AS length"), "key"
            )
            ranges_df = ranges_df.unionByName(
                subspans_df.selectExpr(
                    "key AS digest", "start AS before", "length - end AS after"
                )
            )
        joined_df = lookup(segments_df, ranges_df, ["digest"])
        return stored(
            joined_df.selectExpr("key", "start + before AS start", "end - after AS end")
        )


def _classify_segments(
    segments_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the digests of duplicate segments, and one occurrence of each distinct segment that shares its anchor."""
    with temporary_folder(segments_df.sparkSession, "segments") as temp_folder:
        distinct_df = segments_df.groupBy(
            "anchor", "digest", "length", "anchor_offset"
        ).agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start")).alias("example"),
        )
        distinct_df = stored(distinct_df, f"{temp_folder}/kinds")
        shared_anchors_df = (
            distinct_df.groupBy("anchor")
            .agg(F.count("*").alias("rivals"))
            .filter("rivals > 1")
        )
        candidates_df = lookup(
            distinct_df, stored(shared_anchors_df, f"{temp_folder}/shared"), ["anchor"]
        ).select("*", "example.*")
        return (
            stored(
                distinct_df.filter("copies > 1").select("digest"), f"{folder}/copied"
            ),
            stored(candidates_df.drop("copies", "example"), f"{folder}/contested"),
        )


def _join_segment_bytes(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    locations = F.collect_list(
        F.struct("anchor", "digest", "anchor_offset", "start", "length")
    )
    locations_df = segments_df.groupBy("key").agg(locations.alias("places"))
    joined_df = (
        texts_df.select("key", "data").dropDuplicates(["key"]).join(locations_df, "key")
    )
    return joined_df.selectExpr(
        """inline(transform(places, p ->
            struct(p.anchor, p.digest, p.anchor_offset, substring(data, p.start + 1, p.length) AS data)))"""
    )


def _search_shard(
    batches: Batches, window: int, folder: str, memory_items: int
) -> Batches:
    columns = ("digest", "anchor_offset", "data")
    shard = (
        segment
        for batch in batches
        for segment in zip(*(batch[name].to_pylist() for name in columns))
    )
    with Scratch(folder, memory_items) as scratch:
        for ranges in chunk_by_size(
            find_repeated_ranges(shard, window, scratch), 1 << 16
        ):
            yield pa.record_batch(list(map(list, zip(*ranges))), _RANGES_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for data, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged_spans = []
        retained_chunks = []
        position = 0
        for span in doc_spans or ():
            if not merged_spans or span["start"] > position:
                retained_chunks.append(data[position : span["start"]])
                merged_spans.append(span)
            position = merged_spans[-1]["end"] = max(position, span["end"])
        results.append(
            {
                "removed": merged_spans,
                "kept": b"".join([*retained_chunks, data[position:]]),
            }
        )
    return pa.array(results, pa.struct({"removed": _SPANS_TYPE, "kept": pa.binary()}))
