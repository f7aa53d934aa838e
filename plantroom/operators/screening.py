"""Prefilter raw rows for possible duplicates and unknown assets without shuffling the feed.

Only hashes and distinct asset ids are shuffled. There are no false negatives, and every candidate goes
through the exact checks, so a hash collision adds work but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import Feed
from plantroom.functions.parsing import (
    STANDARD_TIMESTAMP_FORMAT,
    null_if_missing,
    format_epoch_seconds,
    to_instant,
)
from plantroom.operators.bitmaps import BitmapFilter
from plantroom.scratch import materialize
from plantroom.session import scaled_shuffle_partitions


def raw_hash(feed: Feed) -> Column:
    """Return a hash that is identical for a raw reading or event and all its duplicates.

    Measures are never parsed, and the timestamp is parsed only if the feed accepts non-standard formats.
    """
    timestamp = (
        null_if_missing("ts")
        if feed.time_formats == (STANDARD_TIMESTAMP_FORMAT,)
        else to_instant("ts", feed.time_formats)
    )
    return _short_hash(timestamp, *map(null_if_missing, feed.text_fields))


def clean_hash(feed: Feed) -> Column:
    """Reconstruct the ``raw_hash`` that a clean row had before type conversion."""
    timestamp = (
        format_epoch_seconds(F.unix_seconds("ts"))
        if feed.time_formats == (STANDARD_TIMESTAMP_FORMAT,)
        else F.col("ts")
    )
    return _short_hash(timestamp, *feed.text_fields)


def asset_hash() -> Column:
    """Return a hash of the raw asset id."""
    return F.xxhash64("asset_id")


def repeat_sieve(
    raw: DataFrame, feed: Feed, folder: str, loaded: DataFrame | None = None
) -> BitmapFilter:
    """Build a bitmap filter of the duplicate hashes across the raw rows and any previously ``loaded`` clean rows."""
    hashes = raw.select(raw_hash(feed).alias("hash"))
    if loaded is not None:
        hashes = hashes.union(loaded.select(clean_hash(feed)))
    # Scale partitions with the row count: nearly every hash is its own group, held in task memory.
    with scaled_shuffle_partitions(raw.sparkSession, hashes.count()):
        duplicate_hashes = materialize(
            hashes.groupBy("hash").count().filter("count > 1").select("hash"),
            f"{folder}/hashes",
        )
    return BitmapFilter(duplicate_hashes, f"{folder}/repeats")


def find_unknown_assets(
    raw: DataFrame, assets: DataFrame, folder: str
) -> tuple[DataFrame, BitmapFilter]:
    """Return the missing or unregistered raw asset ids and a bitmap filter of their ``asset_hash`` values.

    The ids are materialized so that Spark broadcasts them if there are few, regardless of registry size.
    """
    registered_ids = assets.select(null_if_missing("asset_id").alias("registered_id"))
    # Use a left join: Catalyst would push an anti join below the distinct and shuffle every row's id.
    joined_ids = (
        raw.select("asset_id")
        .distinct()
        .join(registered_ids.hint("merge"), F.expr("asset_id = registered_id"), "left")
    )
    unknown_ids = materialize(
        joined_ids.filter("registered_id IS NULL").select("asset_id"),
        f"{folder}/unknown_ids",
    )
    return unknown_ids, BitmapFilter(
        unknown_ids.select(asset_hash()), f"{folder}/unknown_assets"
    )


def _short_hash(*columns: Column | str) -> Column:
    """Return a hash truncated to 40 bits, since hashes do not compress. At ten billion rows, about 1% collide."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 24)
