"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot, one bit per language, so the bitwise AND of an n-gram's slots gives all languages
that contain it. The predicted language is the one with the most hits over a text, after correcting
for its filter's false positive rate.
"""

import sys
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantroom.llm.arrays import to_struct_array, chunk_by_size, text_slices
from plantroom.llm.runtime import (
    Batches,
    map_batches,
    stored,
    make_text_udf,
    sanitize_text,
)
from plantroom.operators.relational import lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Double hashing: all of an n-gram's slots are derived from two hashes of this width.
_HASH_BITS = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, where bit ``i % 8`` of ``slots[i // 8]`` is the filter for ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    probes: int
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its n-gram hit rate, corrected for false positives."""
        ngram_counts = np.zeros(len(texts))
        mask_histograms = np.zeros((len(self.slots), len(texts) * 256))
        for row_ids, hashes in _iter_ngram_hashes(texts, self.orders):
            ngram_counts += np.bincount(row_ids, minlength=len(texts))
            base_hash, stride, row_ids = hashes >> _HASH_BITS, hashes | 1, row_ids * 256
            slot_indices = [
                (base_hash + probe * stride) & (self.slots.shape[1] - 1)
                for probe in range(self.probes)
            ]
            for plane, hist in zip(self.slots, mask_histograms):
                hist += np.bincount(
                    row_ids + reduce(np.bitwise_and, map(plane.take, slot_indices)),
                    minlength=len(hist),
                )
        hits = np.hstack(
            [hist.reshape(-1, 256) @ _BITS_OF_BYTE for hist in mask_histograms]
        )
        fp_rates = self.false_positive_rates
        scores = (
            (hits / ngram_counts.clip(1)[:, None] - fp_rates)
            / (1 - fp_rates).clip(1e-9)
        ).clip(0, 1)
        best_ids = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_ids),
            score=scores.max(axis=1),
        )


def fit_language_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4),
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = 21,
    num_probes: int = 2,
) -> LanguageBloomFilters:
    """Build the filters from the n-gram counts of every ``text`` whose ``lang`` is not null.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate``,
    which bounds the filter's load, and at least ``min_relative_rate`` times its frequency in any other
    language, so that quotations and mislabelled rows do not add it to every filter. The model takes
    ``2 ** slot_bits`` bytes per eight languages, regardless of corpus size.
    """
    if slot_bits > _HASH_BITS:
        raise ValueError(f"slot_bits is at most {_HASH_BITS}")
    labelled = docs.filter(F.col("lang").isNotNull())
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = tuple(row.lang for row in language_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    language_id = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    texts = labelled.select(
        sanitize_text().alias("text"), language_id.alias("language")
    )
    partial_counts = map_batches(
        texts,
        partial(_count_ngrams, orders=orders),
        "language long, gram long, uses long",
    )
    counts = stored(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = stored(counts.groupBy("language").agg(F.sum("uses").alias("total")))
    rates = lookup(counts, totals, ["language"]).withColumn(
        "rate", F.expr("uses / total")
    )
    selected_ngrams = (
        rates.filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
    )
    slots = _build_bit_slices(selected_ngrams, len(languages), slot_bits, num_probes)
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in slots]
        )
        / slots.shape[1]
    )
    return LanguageBloomFilters(
        languages, orders, num_probes, slots, fill_ratios**num_probes
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties, such as for an unknown script, resolve to the language with more training rows.
    Duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    allowed_languages: tuple[str, ...] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, that reach ``min_score`` in an allowed language (default: any in the model)."""
    prediction = _predict_language(docs, filters)
    languages = list(
        filters.languages if allowed_languages is None else allowed_languages
    )
    return docs.filter(
        prediction.lang_pred.isin(languages) & (prediction.score >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageBloomFilters) -> Column:
    spark = docs.sparkSession
    broadcast_filters = spark.sparkContext.broadcast(filters)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict_udf(sanitize_text())


def _build_bit_slices(
    ngrams: DataFrame, num_languages: int, slot_bits: int, num_probes: int
) -> np.ndarray:
    slot_exprs = (
        f"(shiftright(gram, {_HASH_BITS}) + {probe} * (gram | 1)) % {1 << slot_bits}"
        for probe in range(num_probes)
    )
    bits = ngrams.selectExpr(
        "smallint(language DIV 8) AS plane",
        "smallint(shiftleft(1, int(language % 8))) AS bit",
        f"explode(cast(array({', '.join(slot_exprs)}) AS array<int>)) AS slot",
    )
    slot_masks = (
        bits.groupBy("plane", "slot").agg(F.bit_or("bit").alias("mask")).toArrow()
    )
    slots = np.zeros((max(1, (num_languages + 7) // 8), 1 << slot_bits), np.uint8)
    slots[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    return slots


def _count_ngrams(batches: Batches, orders: tuple[int, ...]) -> Batches:
    def count_batch(batch: pa.RecordBatch):
        for row_ids, hashes in _iter_ngram_hashes(batch["text"], orders):
            keys, counts = np.unique_counts(
                hashes * MAX_LANGUAGES + batch["language"].to_numpy()[row_ids]
            )
            yield pa.table({"key": keys, "uses": counts})

    tables = (
        table
        for batch in batches
        for rows in text_slices(batch["text"])
        for table in count_batch(batch[rows])
    )
    for chunk in chunk_by_size(tables, 1 << 20):
        sums = (
            pa.concat_tables(chunk)
            .group_by("key", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        hashes, language_ids = np.divmod(sums["key"].to_numpy(), MAX_LANGUAGES)
        yield pa.record_batch(
            {
                "language": language_ids,
                "gram": hashes,
                "uses": sums["uses_sum"].to_numpy(),
            }
        )


def _iter_ngram_hashes(
    texts: pa.Array, orders: tuple[int, ...], chunk_size: int = 1 << 16
):
    """Yield arrays of row indices and n-gram hashes, over lower-cased letters with one separator around each word."""
    padded = "".join(f" {text} " for text in texts.to_pylist())
    letters = _case_folding_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 2
    )
    keep_mask = letters > 0
    keep_mask[1:] |= keep_mask[:-1] | (row_ids[1:] != row_ids[:-1])
    keep_mask[:1] = True
    letters = letters[keep_mask]
    row_ids = row_ids[keep_mask]
    for start in range(0, len(letters), chunk_size):
        hashes = np.ones(chunk_size, np.uint64)
        for order in range(1, max(orders) + 1):
            end_slice = slice(start + order - 1, start + order - 1 + chunk_size)
            hashes = hashes[: len(letters[end_slice])]
            hashes = (
                hashes ^ (hashes >> np.uint64(29)) ^ letters[end_slice]
            ) * _MULTIPLIER
            if order in orders:
                in_same_row = row_ids[end_slice] == row_ids[start : start + len(hashes)]
                ngram_hashes = (
                    hashes[in_same_row] >> np.uint64(64 - 2 * _HASH_BITS)
                ).view(np.int64)
                yield row_ids[end_slice][in_same_row].astype(np.int64), ngram_hashes


@cache
def _case_folding_table() -> np.ndarray:
    """Return a lookup table mapping each code point to its lower-case form, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )
