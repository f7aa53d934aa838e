"""Test the built-in queries and the pipeline on sample tables against reference implementations and held-out labels."""

import html
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plantroom.llm import queries
from plantroom.llm.pii_patterns import PATTERN_KINDS
from plantroom.llm.runtime import stored
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_pattern_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_simhash import reference_groups

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    **dict.fromkeys(("text", "lang", "source"), pa.string()),
    "n_chars": pa.int64(),
}


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def documents(sample_folder):
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.fixture(scope="module")
def texts(documents):
    return [(row["doc_id"], row["text"] or "") for row in documents]


@pytest.fixture(scope="module")
def token_ids(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text for _, text in texts], add_special_tokens=False
        )
    ]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_simhash_groups(spark, sample_folder, texts):
    assert to_multiset(queries.simhash_groups(spark, sample_folder)) == to_multiset(
        (row[0], f"{fingerprint:016x}", texts[min(group)][0])
        for row, fingerprint, group in zip(texts, *reference_groups(texts))
    )


def test_embedding_groups(spark, sample_folder):
    embeddings_pdf = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pandas()
    unit_vectors = np.stack(
        [
            vector / np.linalg.norm(vector)
            for vector in embeddings_pdf.embedding.map(np.float64)
        ]
    )
    neighbor_counts = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(*[embeddings_pdf.label.to_numpy()] * 2)
    ).sum(axis=1) - 1
    assert to_multiset(
        queries.embedding_groups(spark, sample_folder).select("vec_id", "n_links")
    ) == to_multiset(zip(embeddings_pdf.vec_id, neighbor_counts))


def test_bpe_round_trip(spark, sample_folder, library, texts, token_ids):
    assert to_multiset(queries.bpe_round_trip(spark, sample_folder)) == to_multiset(
        (
            row[0],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for row, ids in zip(texts, token_ids)
    )


def test_repeated_passage_removal(spark, sample_folder, texts):
    assert to_multiset(
        queries.repeated_passage_removal(spark, sample_folder)
    ) == to_multiset(
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in reference_repeat_removal(
            texts, 400
        )
    )


def test_personal_data_spans(spark, sample_folder, texts):
    actual = queries.personal_data_spans(spark, sample_folder).sort("doc_id").collect()
    for row, (doc_id, text) in zip(actual, texts, strict=True):
        pattern_spans = sorted(reference_pattern_spans(text), key=lambda span: span[1])
        formatted_spans = [":".join(map(str, span)) for span in pattern_spans]
        counts = (
            sum(span[0] == kind for span in pattern_spans) for kind in PATTERN_KINDS
        )
        assert row[:6] == (doc_id, *counts, sha256_hex(",".join(formatted_spans)))
        secret_spans = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-fA-F]{40}", text)
        ]
        assert set(formatted_spans + secret_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(formatted_spans or secret_spans)


def test_token_file_round_trip(spark, sample_folder, texts, token_ids):
    ids_with_eos = [np.array([*ids, 1], "<u4") for ids in token_ids]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    assert to_multiset(
        queries.token_file_round_trip(spark, sample_folder)
    ) == to_multiset(
        (row[0], offset, len(ids), crc32(ids))
        for row, offset, ids in zip(texts, offsets, ids_with_eos)
    )


def test_page_texts(spark, sample_folder):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    assert to_multiset(queries.page_texts(spark, sample_folder)) == to_multiset(
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    )


def test_quality_verdicts(spark, sample_folder, texts):
    actual = queries.quality_verdicts(spark, sample_folder).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in texts
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_language_predictions(spark, sample_folder, documents):
    actual = queries.language_predictions(spark, sample_folder).sort("doc_id").collect()
    assert [row.held_out for row in actual] == [
        crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in documents
    ]
    assert (
        np.mean(
            [
                row.lang_pred == expected["lang"]
                for row, expected in zip(actual, documents)
                if row.held_out
            ]
        )
        > 0.97
    )


def test_source_mix(spark, sample_folder, documents):
    mixed = to_multiset(
        queries.source_mix(spark, sample_folder).select(*DOCUMENT_TYPES)
    )
    assert set(mixed) <= {tuple(row.values()) for row in documents}
    assert mixed.total() == pytest.approx(len(documents), rel=0.15)


def test_each_pipeline_stage_transforms_edge_case_rows(spark, library):
    # The email address is synthetic.
    rows = [
        (1, generate_text(1, 400)),
        (2, generate_text(1, 400).upper()),
        (3, f"{generate_text(3, 30)} ann@example.org"),
        (4, "12 34"),
    ]
    rows += [
        *((doc_id, generate_text(doc_id, 50)) for doc_id in range(10, 40)),
        *make_edge_case_rows(),
    ]
    sources = ["web", "web", "books", None]
    labelled_rows = [
        (*row, "en" if index < 30 else None, sources[index % 4], None)
        for index, row in enumerate(rows)
    ]
    stage_dfs = [
        with_conflicting_columns(make_df(spark, labelled_rows, **DOCUMENT_TYPES))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    original, filtered, deduplicated, masked, mixed = (
        to_multiset(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )
    assert {doc_id for doc_id, _ in original - filtered} == {
        4,
        9001,
        9002,
        9003,
        9004,
        9006,
        None,
    }
    assert sorted(doc_id for doc_id, _ in (filtered - deduplicated).elements()) == [
        2,
        9007,
    ]
    assert (
        list(masked - deduplicated) == [(3, f"{generate_text(3, 30)} [EMAIL]")]
        and masked.total() == deduplicated.total()
    )
    assert stage_dfs[3].where("NOT n_chars <=> length(text)").isEmpty()
    assert set(mixed) < set(masked) and max(mixed.values()) > 1
    assert to_multiset(
        (row.doc_id, row.decoded, *row.token_ids) for row in stage_dfs[-1].collect()
    ) == to_multiset(
        (doc_id, library.decode(ids := library.encode(text).ids), *ids)
        for doc_id, text in mixed.elements()
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    pq.write_table(
        pa.schema(DOCUMENT_TYPES).empty_table(), tmp_path / "documents.parquet"
    )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
