from collections import Counter
from itertools import chain, groupby
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantroom.llm.repeat_shard import find_repeated_ranges
from plantroom.llm.repeats import ResourceLimits, remove_repeated_substrings
from plantroom.llm.segments import cut_segments
from plantroom.llm.spill import Scratch
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = [b"a", b"b", b"\0", b" ", b"abaab" * 3, b"b" * 9]


def reference_repeat_masks(texts: list[bytes], window: int) -> list[bytearray]:
    """Return a mask of repeated bytes for each text by counting all sliding windows across all texts."""
    window_hashes = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    hash_counts = Counter(chain.from_iterable(window_hashes))
    masks = [bytearray(len(text)) for text in texts]
    for hashes, mask in zip(window_hashes, masks):
        for start, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                mask[start : start + window] = b"\1" * window
    return masks


def reference_repeat_removal(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, reference_repeat_masks(texts, window)
    ):
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(mask)), mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def run_repeat_removal(docs_df, *args):
    rows = remove_repeated_substrings(docs_df, *args).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=14), max_size=5),
    st.integers(1, 33),
)
def test_single_shard_repeated_ranges_match_reference(
    tmp_path_factory, fragment_lists, window
):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    columns = {
        "key": list(range(len(texts))),
        "data": pa.array(texts, pa.binary()),
        "copies": [1] * len(texts),
    }
    segments = [
        row
        for batch in cut_segments([pa.record_batch(columns)], window, (window + 1) // 2)
        for row in batch.to_pylist()
    ]
    shard = [
        (
            index,
            segment["anchor_offset"],
            texts[segment["key"]][segment["start"] :][: segment["length"]],
        )
        for index, segment in enumerate(segments)
        for _ in range(min(2, segment["copies"]))
    ]
    masks = [bytearray(len(text)) for text in texts]
    with Scratch(str(tmp_path_factory.getbasetemp()), 100_000) as scratch:
        for index, left_trim, right_trim in find_repeated_ranges(
            shard, window, scratch
        ):
            start, end = (
                segments[index]["start"] + left_trim,
                segments[index]["end"] - right_trim,
            )
            masks[segments[index]["key"]][start:end] = b"\1" * (end - start)
    assert masks == reference_repeat_masks(texts, window)


def test_removal_matches_reference_for_shared_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 200)
    original = generate_text(2, 600)
    below_threshold = generate_text(3, 200)[:397]
    at_threshold = generate_text(4, 200)[:398]
    split_passage = generate_text(5, 200)[:500]
    rows = [
        *(
            (
                10 + index,
                f"{generate_text(10 + index, 90)} {passage} {generate_text(50 + index, index)}",
            )
            for index in range(12)
        ),
        (1, original),
        (2, f"{original[:900]}é{original[901:2000]}!{original[2000:]}"),
        (3, f"a<{below_threshold}>b c<{below_threshold}>d"),
        (4, f"a<{at_threshold}>b c<{at_threshold}>d"),
        (5, split_passage),
        (6, split_passage[:250]),
        (7, split_passage[250:]),
        (8, "x" * 400),
        (9, "y" * 401),
        (30, "ab" * 100_000),
        (31, generate_text(9005, 60_000)[130_000:133_000]),
        *make_edge_case_rows(),
    ]
    actual = run_repeat_removal(with_conflicting_columns(make_df(spark, rows)))
    assert actual == to_multiset(reference_repeat_removal(rows, 400))
    removed_spans = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [len(removed_spans[doc_id]) for doc_id in (3, 4, 5, 8, 9)] == [0, 2, 0, 0, 1]


def test_skewed_anchors_small_shards_and_low_memory_do_not_affect_results(spark):
    rng, passage = Random(3), generate_text(1, 12)
    rows = [
        (
            doc_id,
            f"{generate_text(rng.randrange(25), 3)} {passage} {generate_text(doc_id, 3)}",
        )
        for doc_id in range(60)
    ]
    limits = ResourceLimits(shard_bytes=3000, memory_items=64, crowded_anchor=6)
    assert run_repeat_removal(make_df(spark, rows), 20, limits) == to_multiset(
        reference_repeat_removal(rows, 20)
    )


def test_empty_input_returns_no_rows_and_zero_window_raises(spark):
    assert not run_repeat_removal(make_df(spark, []))
    with pytest.raises(ValueError):
        remove_repeated_substrings(make_df(spark, []), 0)
