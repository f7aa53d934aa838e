"""General-purpose relational operators that tolerate key skew."""

from collections.abc import Iterable, Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named keys, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough; otherwise AQE splits skewed partitions. It only
    does so when the join's shuffles are not shared with an adjacent aggregate, window or join. The condition
    therefore includes a redundant hash term, tagged per lookup, that gives the join its own partitioning.
    """
    prefix, existing_columns = "_lookup_", [name.lower() for name in df.columns]
    while any(name.startswith(prefix) for name in existing_columns):
        prefix += "_"
    aliases = {key: prefix + key for key in keys}
    join_tag = crc32(repr((how, lookup_df.columns)).encode())
    key_type = dict(lookup_df.dtypes)[keys[0]]
    redundant_predicate = " = ".join(
        f"hash(try_cast({column} AS {key_type}), {join_tag}L)"
        for column in (keys[0], aliases[keys[0]])
    )
    condition = F.expr(
        " AND ".join(
            [
                *(f"{key} <=> {alias}" for key, alias in aliases.items()),
                redundant_predicate,
            ]
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def first_row_aggregates(
    columns: Iterable[str], order_by: Sequence[str]
) -> list[Column]:
    """Build aggregate expressions that return each column's value in the group's first row, even if null."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return [
        F.expr(
            f"min({name}) AS {name}"
            if name == order_by[0]
            else f"min_by({name}, {sort_key}) AS {name}"
        )
        for name in columns
    ]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. Rows that tie on ``order_by`` must be identical.

    Uses an aggregate rather than a ranking window, so partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*first_row_aggregates(value_columns, order_by))
        .selectExpr(*df.columns)
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst inlines a projected expression into every predicate that it pushes down, so a range check
    would parse each value three times. The output of a generator is computed once.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns,
        F.inline(F.array(F.struct(*columns.values()))).alias(*columns),
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery for use in other expressions."""
    return df.agg(aggregate).scalar()
