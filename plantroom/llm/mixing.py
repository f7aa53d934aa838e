"""Mix sources to target weights by Poisson resampling, using only native Spark expressions."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.llm.runtime import unique_column_name, stored
from plantroom.operators.relational import lookup, global_aggregate

# Higher rates are split into equal parts so that exp(-rate) never underflows. The summed draws are still Poisson.
_MAX_PART_RATE = 8
# At _MAX_PART_RATE, the probability of a higher count is below the resolution of the uniform draw.
_MAX_PART_COUNT = 44


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` (expected copies per row) of each ``source``.

    Shares are proportional to ``weights``, where a missing source has weight 0. Without weights they are
    proportional to ``size ** (1 / temperature)``: 1 keeps the corpus proportions and higher values flatten
    them. Shares are normalized over the sources present, and the mix is ``epochs`` times the input size.
    Each row has size 1 unless ``size`` is given, e.g. as a token count; null and negative sizes count as 0.
    A null source is treated as its own group.
    """
    if temperature <= 0 or not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    row_size = F.greatest(F.lit(1) if size is None else size, F.lit(0))
    sizes = stored(
        docs.groupBy("source").agg(F.sum(row_size).cast("double").alias("size"))
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = sizes.withColumn(
        "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
    )
    share = F.zeroifnull(
        F.try_divide("weight", global_aggregate(weighted, F.sum("weight")))
    )
    rate = F.zeroifnull(
        F.try_divide(
            F.col("share") * epochs * global_aggregate(sizes, F.sum("size")), "size"
        )
    )
    return weighted.select("source", "size", share.alias("share")).withColumn(
        "rate", rate
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 42, numbered: bool = True
) -> DataFrame:
    """Replicate each row a Poisson number of times, with its source's ``rate`` as the mean, and shuffle globally.

    Counts and order depend only on the seed and each row's id and text, so reruns and task retries
    produce the same mix, and rows with the same id and text get the same count. Null ids and texts are
    hashed like any other value, sources without a rate are dropped, and empty input returns no rows.
    All columns are preserved. If ``numbered``, two are added: ``copy``, a zero-based index per input row,
    and ``shuffle_key``, which is ascending within and across partitions.
    """
    cdf_col = unique_column_name(docs, "distribution")
    hash_col = unique_column_name(docs, "draw")
    copy_col, key_col = (
        ("copy", "shuffle_key")
        if numbered
        else (unique_column_name(docs, "copy"), unique_column_name(docs, "shuffle_key"))
    )
    distributions = stored(
        rates.select("source", _poisson_cdf_table(F.col("rate")).alias(cdf_col))
    )
    hashed = lookup(docs, distributions, ["source"]).withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    num_copies = _sample_inverse_cdf(F.col(cdf_col), F.col(hash_col))
    replicated = hashed.withColumn(
        copy_col, F.explode(F.array_remove(F.sequence(F.lit(-1), num_copies - 1), -1))
    )
    keyed = replicated.withColumn(
        key_col, F.xxhash64(hash_col, copy_col, F.lit("order"))
    ).drop(cdf_col, hash_col)

    # The keys are uniformly distributed, so equal-width ranges balance the partitions without a sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.shiftright(
        (F.shiftright(key_col, 32) + (1 << 31)) * num_partitions, 32
    ).cast("int")
    shuffled = keyed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        key_col
    )
    return shuffled if numbered else shuffled.drop(copy_col, key_col)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _poisson_cdf_table(rate: Column) -> Column:
    """Split ``rate`` into equal parts and return their number and one part's Poisson CDF, starting at count 0."""
    num_parts = F.greatest(F.ceil(rate / _MAX_PART_RATE), F.lit(1)).cast("int")
    mean = rate / num_parts

    def extend_cdf(acc: Column, count: Column) -> Column:
        pmf = acc.mass * mean / count
        totals = F.concat(acc.totals, F.array(F.element_at(acc.totals, -1) + pmf))
        return F.struct(pmf.alias("mass"), totals.alias("totals"))

    initial = F.struct(
        F.exp(-mean).alias("mass"), F.array(F.exp(-mean)).alias("totals")
    )
    cdf = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PART_COUNT)), initial, extend_cdf
    ).totals
    return F.struct(num_parts.alias("parts"), cdf.alias("cumulative"))


def _sample_inverse_cdf(cdf_table: Column, row_hash: Column) -> Column:
    """Draw one count per part by inverse transform sampling and return their sum."""

    def add_part_sample(acc: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(row_hash, part), 16) / float(1 << 48)
        return acc + F.size(
            F.filter(cdf_table.cumulative, lambda probability: probability <= uniform)
        )

    return F.aggregate(F.sequence(F.lit(1), cdf_table.parts), F.lit(0), add_part_sample)
