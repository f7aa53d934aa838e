"""Running totals, row numbers and forward fills over sequences of any length.

A plain window sorts all rows of a key in one task. Here a sequence is split into consecutive *blocks*:
the window runs within each block, and one summary row per block propagates state across boundaries.
Blocks are a pure function of the row, so a recomputed task gives the same result. Keys must not
be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantroom.functions.clock import DAY, MINUTE, time_bucket
from plantroom.operators import bitmaps
from plantroom.operators.relational import lookup
from plantroom.scratch import materialize, session_folder
from plantroom.session import shuffle_partitions

# Target maximum number of rows per key for a single task to sort.
BLOCK_ROWS = 1_000_000
_SAMPLES_PER_BLOCK = 64


def sequence_blocks(column: str = "ingest_seq") -> list[Column]:
    """Return nested block ids, coarse to fine, for a unique 64-bit column with any distribution.

    A fine block holds at most 2**16 rows, and each level above it at most 2**24 summaries.
    """
    return [F.shiftright(column, 40), F.shiftright(column, 16)]


def with_time_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_seconds: int = DAY,
    max_rows: int = BLOCK_ROWS,
    sequence: str = "ingest_seq",
) -> DataFrame:
    """Add a ``block`` column that is non-decreasing per key when ordered by ``ts`` and the unique ``sequence``.

    A block is a time bucket of ``block_seconds``. A bucket with over ``max_rows`` for one key is split into
    minutes, then seconds, then sequence ranges, as needed. A first pass detects skewed buckets from a
    hash-based sample, which affects only task balance.
    """
    return plan_time_blocks(df, keys, block_seconds, max_rows, sequence)[0]


def plan_time_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_seconds: int = DAY,
    max_rows: int = BLOCK_ROWS,
    sequence: str = "ingest_seq",
) -> tuple[DataFrame, int]:
    """Return the ``with_time_blocks`` result and a partition count, estimated from its sample, for ``max_rows`` each."""
    sample_interval = max(1, max_rows // _SAMPLES_PER_BLOCK)
    bucket_starts = [
        time_bucket(width) * width
        for width in (block_seconds, min(block_seconds, MINUTE), 1)
    ]
    sampled = df.filter(F.xxhash64(sequence) % sample_interval == 0).select(
        *keys, F.posexplode(F.array(*bucket_starts))
    )
    counts = materialize(
        sampled.toDF(*keys, "_level", "_slot").groupBy(*keys, "_level", "_slot").count()
    )
    total_count, max_count = (
        counts.filter("_level = 0")
        .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
        .first()
    )
    num_partitions = ceil(total_count * sample_interval / max_rows)
    if max_count * sample_interval <= max_rows:
        return df.withColumn("block", bucket_starts[0]), num_partitions

    flagged = df
    skewed_buckets = materialize(
        counts.filter(F.col("count") * sample_interval > max_rows)
    )
    for level, start in enumerate(bucket_starts):
        buckets = skewed_buckets.filter(F.col("_level") == level).select(
            *keys, "_slot", F.lit(True).alias(f"_crowded_{level}")
        )
        flagged = lookup(
            flagged.withColumn("_slot", start), buckets, [*keys, "_slot"], "left"
        )
    split_by_minute, split_by_second, split_by_sequence = accumulate(
        (F.col(f"_crowded_{level}") for level in range(3)), and_
    )
    start = F.greatest(
        bucket_starts[0],
        F.when(split_by_minute, bucket_starts[1]),
        F.when(split_by_second, bucket_starts[2]),
    )
    sequence_bucket = F.when(
        split_by_sequence, F.expr(f"{sequence} DIV {max_rows}")
    ).otherwise(0)
    block = start.cast("decimal(13)") * F.expr(f"{2**64}BD") + sequence_bucket
    return flagged.select(*df.columns, block.alias("block")), num_partitions


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys``, using ``num_partitions`` if it exceeds the session's shuffle partition count."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > shuffle_partitions(df.sparkSession)
        else df.repartition(*keys)
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    num_partitions: int = 0,
) -> DataFrame:
    """Add ``output_column`` with the cumulative sum of ``amount`` per key, including the current row.

    ``blocks`` go from coarse to fine and must be non-decreasing along ``order_by``. If ``num_partitions``
    is set, the finest blocks are distributed with ``repartition_by_keys``.
    """
    levels = {
        f"_block_{level}": _non_null_join_key(block)
        for level, block in enumerate(blocks)
    }
    totals = _compute_block_prefix_sums(
        df.withColumns({**levels, "_amount": amount}),
        list(keys),
        list(levels),
        order_by,
        num_partitions,
    )
    return totals.withColumnRenamed("_total", output_column).selectExpr(
        *df.columns, output_column
    )


def _compute_block_prefix_sums(
    df: DataFrame,
    keys: list[str],
    levels: list[str],
    order_by: Sequence[str],
    num_partitions: int = 0,
) -> DataFrame:
    """Compute prefix sums within each finest block, then add offsets computed recursively from the block sums."""
    block_keys = keys + levels
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = (
        repartition_by_keys(df, block_keys, num_partitions) if num_partitions else df
    ).withColumn("_total", F.sum("_amount").over(running_window))
    if not levels:
        return local_totals
    block_sums = df.groupBy(*block_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = _compute_block_prefix_sums(
        block_sums, keys, levels[:-1], levels[-1:]
    ).selectExpr(*block_keys, "_total - _amount AS _offset")
    return (
        local_totals.join(offsets.hint("merge"), block_keys)
        .withColumn("_total", F.expr("_offset + _total"))
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    num_partitions: int = 0,
) -> DataFrame:
    """Add ``output_column`` with a consecutive, 1-based row number per key."""
    # Counting the last ordering column, rather than rows, keeps it from being pruned under the block
    # summaries. Both branches of the plan can then reuse the upstream shuffle.
    return with_running_total(
        df,
        output_column,
        F.expr(f"bigint({order_by[-1]} IS NOT NULL)"),
        keys,
        order_by,
        blocks,
        num_partitions,
    )


def with_load_order_number(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str] = (),
    sequence: str = "ingest_seq",
) -> DataFrame:
    """Add ``output_column`` with a consecutive, 1-based row number ordered by a unique sequence column."""
    return with_row_number(
        df, output_column, keys, [sequence], sequence_blocks(sequence)
    )


def with_bitmap_row_number(
    df: DataFrame,
    output_column: str,
    sequence: str = "ingest_seq",
    folder: str | None = None,
) -> DataFrame:
    """Number rows like ``with_load_order_number`` without keys, optimized for large, wide DataFrames.

    A row's number is the count of set bits up to and including its own in a bitmap of the sequence, stored in
    the working ``folder``. Falls back to a shuffle if the sequence is too sparse, or has nulls or duplicates.
    """
    if bitmaps.has_few_rows(df):
        return with_load_order_number(df, output_column, sequence=sequence)
    folder = folder or session_folder(df.sparkSession, "numbers")
    words = materialize(
        bitmaps.build_bitmap_words(df, F.col(sequence)), f"{folder}/words"
    )
    page_count, is_unique = words.selectExpr(
        "count(DISTINCT _page)",
        "every(word IS NOT NULL AND bit_count(bits) = row_count)",
    ).first()
    if page_count > bitmaps.MAX_PAGES or not is_unique:
        return with_load_order_number(df, output_column, sequence=sequence)

    prefix_sum_sql = "(sums, word) -> array_append(sums, smallint(element_at(sums, -1) + bit_count(word)))"
    counted_pages = bitmaps.build_bitmap_pages(words).selectExpr(
        "*", f"aggregate(_words, array(0S), {prefix_sum_sql}) AS _before"
    )
    totals = with_running_total(
        counted_pages,
        "_through",
        F.col("_before")[64],
        [],
        ["_page"],
        sequence_blocks("_page"),
    )
    pages = materialize(totals, f"{folder}/pages")
    word_index = bitmaps.word_index_sql(sequence)
    rank_in_word = (
        f"bit_count(shiftleft(_words[{word_index}], 63 - int({sequence} & 63)))"
    )
    row_number = f"_through - _before[64] + _before[{word_index}] + {rank_in_word}"
    return bitmaps.join_bitmap_pages(df, pages, sequence).selectExpr(
        *df.columns, f"{row_number} AS {output_column}"
    )


def forward_fill(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    num_partitions: int = 0,
) -> DataFrame:
    """Add a column per entry of ``values`` with its last non-null value up to and including each row.

    Blocks are distributed with ``repartition_by_keys``, using ``num_partitions``.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    # Repartition before computing the values so that the rows and their summaries reuse the same shuffle.
    partitioned = repartition_by_keys(
        df.withColumn("_block", _non_null_join_key(block)),
        [*keys, "_block"],
        num_partitions,
    )
    locally_filled = partitioned.withColumns(
        {
            name: F.last(value, True).over(running_window)
            for name, value in values.items()
        }
    )

    last_rows = locally_filled.withColumn(
        "_next", F.lead("_block").over(block_window)
    ).filter("_next IS NULL")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = last_rows.select(
        *keys,
        "_block",
        *(
            F.last(name, True).over(preceding_window).alias(f"_opening_{name}")
            for name in values
        ),
    )
    return locally_filled.join(
        initial_values.hint("merge"), [*keys, "_block"]
    ).selectExpr(
        *df.columns,
        *(f"coalesce({name}, _opening_{name}) AS {name}" for name in values),
    )


def _non_null_join_key(block: Column) -> Column:
    """Make a join key non-nullable, since a null filter on only one plan branch would prevent shuffle reuse."""
    return F.coalesce(block, F.lit(0))
