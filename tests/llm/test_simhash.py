import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from plantroom.llm import simhash
from plantroom.llm.components import connected_components
from plantroom.llm.runtime import stored
from plantroom.session import settings
from tests.llm.corpus import (
    to_multiset,
    brute_force_components,
    make_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    min_non_null,
    with_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_groups(rows, shingle_size=4, max_distance=4):
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in rows]
    return fingerprints, brute_force_components(
        len(rows),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )


def make_near_duplicate_chains():
    """Build transitively connected groups of near-duplicates, each differing from the previous by a word or two."""
    rng, texts = Random(0), []
    for chain_id in range(4):
        words = generate_text(chain_id, 250).split()
        for _ in range(40):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1).upper()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts + texts[:1] * 80))


@given(st.text(st.sampled_from("aAbÉé \n\x0b\x1c 😀"), max_size=40), st.integers(1, 5))
def test_fingerprints_match_reference(text, shingle_size):
    assert simhash.compute_simhash(
        text.encode(), shingle_size
    ) % 2**64 == reference_fingerprint(text, shingle_size)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([10, 10**7, 10**9, 10**12])
)
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(
    flipped_bits, corpus_size
):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in simhash.build_bucket_masks(corpus_size, 4)
    )


@pytest.mark.parametrize(("length", "distance", "tile_rows"), [(4, 4, 2048), (2, 6, 4)])
def test_groups_match_all_pairs_comparison(spark, length, distance, tile_rows):
    rows = make_near_duplicate_chains() + make_edge_case_rows()
    fingerprints, groups = reference_groups(rows, length, distance)
    actual = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_df(spark, rows)), length, distance, tile_rows
    ).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == to_multiset(
        (row[0], fingerprint, min_non_null(rows[member][0] for member in group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    )
    assert max(len({fingerprints[member] for member in group}) for group in groups) > 10


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_near_duplicate_chains() + make_edge_case_rows()
    docs_df = with_conflicting_columns(make_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    groups = {frozenset(group) for group in reference_groups(rows)[1]}
    representatives = [
        min(
            (rows[member] for member in group), key=lambda row: (row[0] is None, row[0])
        )
        for group in groups
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "place")
    ) == to_multiset((*row, "mine") for row in representatives)


def test_deduplication_shuffles_text_once(spark):
    docs_df = stored(make_df(spark, make_near_duplicate_chains()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        text_side_plan = get_executed_plan(simhash.drop_near_duplicates(docs_df)).split(
            "FileScan"
        )[0]
    assert text_side_plan.count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert not simhash.find_near_duplicate_groups(make_df(spark, [])).collect()


def test_connected_components_handles_chain_star_and_random_edges_across_tasks(spark):
    rng = Random(1)
    chain = rng.sample(range(150), 150)
    edges = {*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 399)), (7, 7)}
    edges |= {(rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(90)}
    groups = brute_force_components(
        400, lambda src, dst: (src, dst) in edges or (dst, src) in edges
    )
    actual_df = connected_components(
        make_df(spark, edges, node=pa.int64(), parent=pa.int64()), links_per_task=90
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(group)) for node, group in enumerate(groups) if node != min(group)
    )
