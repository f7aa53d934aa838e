"""Pipeline that turns raw documents into a shuffled, tokenized training dataset.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.llm import bpe, language, mixing, pii, simhash
from plantroom.llm.queries import read_table
from plantroom.llm.runtime import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. Filtering ignores a document's own label, even if null.
    """
    return language.filter_by_language(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = pii.mask_pii(docs, pii.fit_tagger(docs))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size."""
    return mixing.mix_sources(
        docs, mixing.compute_sampling_rates(docs, temperature=2.0), numbered=False
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, BPE ``token_ids``, ``n_tokens`` and ``decoded`` text for each row."""
    encoded_df = bpe.encode(docs, keep=("doc_id", "lang", "source"))
    return bpe.decode(
        encoded_df.selectExpr("*", "ids AS token_ids", "bigint(size(ids)) AS n_tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encode_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
