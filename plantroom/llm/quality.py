"""Document quality filtering: two heuristic rules, then boosted trees over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.llm.arrays import to_struct_array, factorize, get_string_buffers
from plantroom.llm.boosting import Forest, fit_forest
from plantroom.llm.runtime import (
    make_arrow_udf,
    bounded_sample,
    stored,
    make_text_udf,
    sanitize_text,
)

# Maps each character-count statistic to the UTF-8 leading bytes it counts.
_FIRST_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte >> 6 != 2 and chr(byte) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_exclamations": b"!",
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_FIRST_BYTES,
)

# Feature expressions and their monotonic constraints: increasing (1), decreasing (-1) or unconstrained (0).
FEATURES = {
    "n_words": 1,
    "try_divide(word_chars, n_words)": 0,
    "try_divide(n_words, n_lines)": 0,
    "try_divide(n_stops, n_words)": 0,
    "try_divide(n_distinct_words, n_words)": 0,
    "try_divide(n_symbols, word_chars)": -1,
    "try_divide(n_capitals, word_chars)": -1,
    "try_divide(n_digits, word_chars)": -1,
    "try_divide(n_exclamations, n_words)": -1,
    "try_divide(n_dup_lines, n_lines)": -1,
    "try_divide(n_repeat_words, n_words)": -1,
}


def add_document_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each count in ``STATISTICS``. All counts are 0 for a null or blank text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    ``n_dup_lines`` counts duplicates of an earlier line, and ``n_repeat_words`` counts the words covered
    by any word trigram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    counts = make_text_udf(docs.sparkSession, _compute_text_statistics, schema)(
        sanitize_text()
    )
    return docs.withColumns({name: counts[name] for name in STATISTICS})


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> Forest:
    """Fit the model to ``labels (doc_id, quality)``, using at most ``max_examples`` documents sampled by id hash.

    Rows with a null id or label are ignored, and a document with multiple labels gets the lowest.
    With no training examples, the model accepts every document.
    """
    binary_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("double(min(quality) > 0) AS good"))
    )
    # Force a sort-merge join. Spark estimates an array's size as one element of a well-compressed table,
    # and would otherwise broadcast every document's features.
    examples = statistics.select("doc_id", _feature_array().alias("features")).join(
        binary_labels.hint("merge"), "doc_id"
    )
    sample = bounded_sample(stored(examples), max_examples).toArrow()
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(
        features, sample["good"].to_numpy(), np.array(list(FEATURES.values()))
    )


def score_quality(
    statistics: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), the model's ``quality_score``, and ``kept``.

    ``kept`` is true if a row passes both rules and reaches ``min_score``; null and empty texts are too short.
    Duplicate rows, null ids and other columns are preserved, and empty input returns no rows.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    score = make_arrow_udf(statistics.sparkSession, score_batch, "double")(
        _feature_array()
    )
    fails_rules = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    is_kept = ~fails_rules & (score >= min_score)
    return statistics.withColumns(
        {"base_failed": fails_rules, "quality_score": score, "kept": is_kept}
    )


def _feature_array() -> Column:
    return F.array(
        *(F.expr(f"coalesce(double({feature}), 0D)") for feature in FEATURES)
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = get_string_buffers(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    word_row_ids, word_codes = _factorize_per_text(pc.ascii_split_whitespace(texts))
    line_row_ids, line_codes = _factorize_per_text(pc.split_pattern(texts, "\n"))
    row_ids_by_statistic = {
        "n_words": word_row_ids,
        "n_distinct_words": word_row_ids[_is_first_occurrence(word_codes)],
        "n_repeat_words": word_row_ids[_in_repeated_window(word_codes)],
        "n_lines": line_row_ids,
        "n_dup_lines": line_row_ids[~_is_first_occurrence(line_codes)],
    }
    return to_struct_array(
        **{
            name: np.bincount(row_ids, minlength=len(texts))
            for name, row_ids in row_ids_by_statistic.items()
        },
        **{
            name: histogram[:, list(first_bytes)].sum(axis=1)
            for name, first_bytes in _FIRST_BYTES.items()
        },
    )


def _factorize_per_text(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank token's row index and an integer code shared only by equal tokens in that row."""
    values = tokens.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(values)).to_numpy() > 0
    row_ids = pc.list_parent_indices(tokens).to_numpy()[is_non_blank]
    return row_ids, factorize(row_ids * len(values) + factorize(values)[is_non_blank])


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(words: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram.

    Texts share no word codes, so a trigram that crosses a text boundary never repeats.
    """
    bigrams = factorize(words[:-1] * len(words) + words[1:])
    trigrams = factorize(bigrams[:-1] * len(words) + words[2:])
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    covered = np.zeros(len(words), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered
