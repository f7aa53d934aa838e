"""Predefined corpus jobs. Each takes a SparkSession and the Parquet table directory, and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.llm import (
    bpe,
    embeddings,
    extraction,
    language,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    token_files,
)
from plantroom.llm.pii_patterns import PATTERN_KINDS
from plantroom.llm.runtime import stored
from plantroom.scratch import session_folder


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``embeddings``, ``pages`` or ``labels``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine similarity >= 0.93)."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode(read_table(spark, folder)).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
    )
    return bpe.decode(encoded_df).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return repeats.remove_repeated_substrings(
        read_table(spark, folder), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those matched by the fixed patterns."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs_df = read_table(spark, folder)
    pii_df = pii.detect_pii(docs_df, pii.fit_tagger(docs_df))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files with EOS id 1, then read back each one's offset, length and checksum."""
    output_path = f"{session_folder(spark, 'tokens')}/corpus"
    token_files.write_token_files(read_table(spark, folder), output_path, end_id=1)
    tokenized_df = token_files.read_token_files(spark, output_path, packed=True)
    return tokenized_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extraction.extract_text(read_table(spark, folder, "pages"))
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and quality filter results from the rules and a forest fit on labelled data."""
    stats_df = stored(
        quality.add_document_statistics(read_table(spark, folder)).select(
            "doc_id", *quality.STATISTICS
        )
    )
    model = quality.fit_quality_model(stats_df, read_table(spark, folder, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.score_quality(stats_df, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs_df = read_table(spark, folder).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    filters = language.fit_language_filters(docs_df.filter("NOT held_out"))
    return language.identify_languages(docs_df, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    docs_df = read_table(spark, folder)
    return mixing.mix_sources(
        docs_df, mixing.compute_sampling_rates(docs_df, temperature=2.0)
    )
