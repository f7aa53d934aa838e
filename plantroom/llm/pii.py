"""PII detection and masking with a semi-Markov conditional random field.

The model scores whole candidate segments by their shape, validation checks and context, and predicts
boundaries and entity kinds jointly. It detects what fixed patterns cannot: national phone formats, ID
numbers, secrets, names after a title or introduction, street addresses, and numbers that are not clearly
delimited. Pattern matches are always reported as well.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.llm.pii_examples import ENTITY_KINDS, generate_synthetic_examples
from plantroom.llm.pii_patterns import Span, find_pattern_spans
from plantroom.llm.pii_segments import (
    TRIGGER_REGEX,
    MAX_ENTITY_TOKENS,
    build_lattice,
    find_candidate_passages,
    tokenize,
)
from plantroom.llm.runtime import bounded_sample, make_text_udf, sanitize_text
from plantroom.llm.semi_crf import SemiCrf, fit_semi_crf

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_PROSE_WORDS_PER_DOCUMENT = 100
_MAX_CHUNK_TOKENS = 2048


def fit_tagger(
    docs: DataFrame,
    annotated: Iterable[tuple[str, list[Span]]] = (),
    max_documents: int = 300,
    planted: int = 3000,
) -> SemiCrf:
    """Fit the tagger on ``planted`` synthetic sentences and any ``annotated`` short texts.

    The sentences draw context words from at most ``max_documents`` documents, sampled by id hash, so the
    model learns what non-PII text looks like in this corpus. Without documents, common English words are used.
    """
    words = F.slice(
        F.split(sanitize_text(), r"\s+", _PROSE_WORDS_PER_DOCUMENT + 1),
        1,
        _PROSE_WORDS_PER_DOCUMENT,
    )
    sample = bounded_sample(docs.select("doc_id", "text"), max_documents)
    rows = sample.select(
        F.filter(words, lambda word: F.length(word).between(1, 40))
    ).collect()
    corpus_words = [
        word
        for row in rows
        for word in row[0]
        if not re.search(TRIGGER_REGEX, f"{word} ")
    ]
    examples = [
        _build_training_example(text, spans)
        for text, spans in chain(
            generate_synthetic_examples(corpus_words, planted), annotated
        )
    ]
    return fit_semi_crf(examples, len(ENTITY_KINDS) + 1)


def detect_pii(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Add ``spans``: every ``(kind, start, end, by_pattern)`` in the full text, sorted by start and then kind.

    Offsets are in code points, and spans of different kinds may overlap. A null or empty text has no
    spans. Duplicate rows, null ids and other columns are preserved, and empty input returns no rows.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row_id in _find_rows_with_triggers(texts):
            spans_by_row[row_id] = find_spans(
                texts[row_id].as_py(), broadcast_tagger.value
            )
        return pa.array(spans_by_row, _SPANS_TYPE)

    schema = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return docs.withColumn(
        "spans", make_text_udf(docs.sparkSession, detect_batch, schema)(sanitize_text())
    )


def mask_pii(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Other text, null texts, duplicate rows
    and other columns are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row_id in _find_rows_with_triggers(texts):
            if spans := find_spans(
                text := texts[row_id].as_py(), broadcast_tagger.value
            ):
                masked[row_id] = _mask_spans(text, spans)
        return pa.array(masked, pa.string())

    masked_text = make_text_udf(docs.sparkSession, mask_batch, "string")(
        sanitize_text()
    )
    return docs.withColumn("text", F.coalesce(masked_text, "text"))


def find_spans(text: str, tagger: SemiCrf) -> list[tuple[str, int, int, bool]]:
    """Return the pattern matches in a text, plus any model predictions they do not fully cover."""
    spans, covered = [], np.zeros(len(text), bool)
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, True))
        covered[start:end] = True
    for kind, start, end in predict_spans(text, tagger):
        if not covered[start:end].all():
            spans.append((kind, start, end, False))
    return sorted(
        spans, key=lambda span: (span[1], ENTITY_KINDS.index(span[0]), span[2])
    )


def predict_spans(text: str, tagger: SemiCrf) -> Iterator[Span]:
    """Yield the entities in the highest-scoring segmentation of each candidate passage.

    Long passages are decoded in overlapping chunks. Entities that start near the end of a chunk are
    deferred to the next one.
    """
    for passage in find_candidate_passages(text):
        token_iter = tokenize(text, *passage)
        tokens = []
        cursor = 0
        while cursor < len(
            tokens := tokens + list(islice(token_iter, _MAX_CHUNK_TOKENS))
        ):
            cutoff = len(tokens) - (
                4 * MAX_ENTITY_TOKENS if len(tokens) >= _MAX_CHUNK_TOKENS else 0
            )
            for first, stop, label in tagger.decode(build_lattice(text, tokens)):
                if cursor <= first < cutoff:
                    yield ENTITY_KINDS[label - 1], tokens[first][0], tokens[stop - 1][1]
                    cursor = stop
            overlap_start = max(0, cutoff - 2 * MAX_ENTITY_TOKENS)
            tokens = tokens[overlap_start:]
            cursor = max(cursor, cutoff) - overlap_start


def _build_training_example(text: str, spans: list[Span]) -> tuple:
    """Return a text's lattice and the labelled spans that match one of its candidate segments."""
    tokens = list(tokenize(text, 0, len(text)))
    lattice = build_lattice(text, tokens)
    labels = {(start, end): ENTITY_KINDS.index(kind) + 1 for kind, start, end in spans}
    ranges = (
        (first, stop, (tokens[first][0], tokens[stop - 1][1]))
        for first, stop in lattice.segments
    )
    return lattice, [
        (first, stop, labels[bounds])
        for first, stop, bounds in ranges
        if bounds in labels
    ]


def _find_rows_with_triggers(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, TRIGGER_REGEX)
    ).to_pylist()


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
