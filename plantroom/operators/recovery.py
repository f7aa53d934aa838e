"""Revalidate rejected rows after the registry or the accepted timestamp formats have changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import Feed
from plantroom.operators.cleaning import (
    get_rejected_rows,
    filter_registered_assets,
    get_valid_rows,
)
from plantroom.operators.relational import lookup


def revalidate_rows(
    raw: DataFrame,
    loaded: DataFrame,
    assets: DataFrame,
    feed: Feed,
    order_by: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Return every raw row unchanged, with an ``outcome`` and any remaining rejection ``reasons``.

    A row is ``rejected`` if it still fails validation. It is a ``duplicate`` if its cleaned fields match
    a ``loaded`` row or a row that sorts earlier by ``order_by``, and ``recovered`` otherwise.
    """
    with_raw_row = raw.selectExpr(
        *feed.fields, "struct(*) AS _row", f"struct({', '.join(order_by)}) AS _place"
    )
    valid = filter_registered_assets(get_valid_rows(with_raw_row, feed), assets)
    combined = valid.select(*feed.fields, "_place").unionByName(
        loaded.select(*feed.fields), allowMissingColumns=True
    )
    dedup_groups = combined.groupBy(*feed.fields).agg(
        F.expr("min(_place) AS _first"), F.expr("every(_place IS NOT NULL) AS new")
    )
    accepted = lookup(
        valid, dedup_groups.filter("new"), feed.fields, "left"
    ).selectExpr("_row.*", "if(_place <=> _first, 'recovered', 'duplicate') AS outcome")
    rejected = get_rejected_rows(raw, assets, feed).withColumn(
        "outcome", F.lit("rejected")
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)
