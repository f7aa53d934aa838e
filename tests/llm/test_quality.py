import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from plantroom.llm import quality
from plantroom.llm.boosting import fit_forest
from plantroom.llm.runtime import stored
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_TYPES = {"doc_id": pa.int64(), "quality": pa.int32()}


def reference_counts(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    text = text or ""
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab#é  \n\n\r ", k=rng.randrange(60))))
        for doc_id in range(400)
    ]
    rows += [
        (400, "a b c"),
        (401, "a b c"),
        (402, "a b"),
        (403, "c a b"),
        (404, "x x x x"),
        *make_edge_case_rows(),
    ]
    actual_df = quality.add_document_statistics(
        with_conflicting_columns(make_df(spark, rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_quality_model_classifies_held_out_documents(spark):
    # Generate synthetic low-quality documents by corrupting prose.
    corruptions = [
        str,
        str,
        str,
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    rows = [
        (doc_id, corruptions[doc_id % 5](generate_text(doc_id, 60 + doc_id % 97)))
        for doc_id in range(400)
    ]
    boundary_rows = [
        (500, generate_text(1, 49)),
        (501, generate_text(1, 50)),
        (502, "a b c d e " * 6 + generate_text(2, 30)),
        (503, "a b c d e " * 6 + generate_text(2, 29)),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 < 3)) for doc_id in range(200)),
        (3, 1),
        (4, None),
        (None, 0),
        (777, 0),
    ]
    stats_df = quality.add_document_statistics(
        with_conflicting_columns(
            make_df(spark, rows + boundary_rows + make_edge_case_rows())
        )
    )
    forest = quality.fit_quality_model(
        stats_df, make_df(spark, labels, **LABEL_TYPES), max_examples=150
    )
    scored_rows = quality.score_quality(stats_df, forest).collect()
    scored_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows + boundary_rows + make_edge_case_rows())
    assert all(
        scored_by_id[doc_id].kept == (doc_id % 5 < 3) for doc_id in range(200, 400)
    )
    assert [
        scored_by_id[doc_id].base_failed for doc_id in (500, 501, 502, 503, 9001)
    ] == [True, False, False, True, True]
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_training_does_not_broadcast_document_level_tables(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain()
        return stored(df)

    monkeypatch.setattr(quality, "stored", explain_and_store)
    stats_df = stored(
        quality.add_document_statistics(
            make_df(spark, [(1, generate_text(1, 80)), (2, "short")])
        )
    )
    quality.fit_quality_model(stats_df, make_df(spark, [(1, 1), (2, 0)], **LABEL_TYPES))
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(7 * features).sum(axis=1)
        + 3 * features[:, 0]
        + rng.normal(size=3000) * 0.3
        > 1.5
    ).astype(float)

    def compute_deltas(forest, feature_index):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.probabilities(grid).reshape(100, 50), axis=1)

    unconstrained, constrained = (
        fit_forest(features[:2000], labels[:2000], np.array(constraints))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        (unconstrained.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.88
    assert (
        compute_deltas(unconstrained, 0).min() < -0.01
        and compute_deltas(unconstrained, 1).max() > 0.01
    )
    assert (
        compute_deltas(constrained, 0).min() > -1e-12
        and compute_deltas(constrained, 1).max() < 1e-12
    )
    assert (
        compute_deltas(constrained, 0).max() > 0.01
        and compute_deltas(constrained, 2).min()
        < -0.01
        < 0.01
        < compute_deltas(constrained, 2).max()
    )


def test_falls_back_to_rules_without_labels_and_handles_empty_input(spark):
    stats_df = quality.add_document_statistics(
        make_df(spark, [(1, generate_text(1, 80)), (2, "short")])
    )
    forest = quality.fit_quality_model(stats_df, make_df(spark, [], **LABEL_TYPES))
    assert to_multiset(
        quality.score_quality(stats_df, forest).select("doc_id", "kept")
    ) == to_multiset([(1, True), (2, False)])
    assert not quality.score_quality(
        quality.add_document_statistics(make_df(spark, [])), forest
    ).collect()
