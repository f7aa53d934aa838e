"""One-off ingestion jobs that write rejected records to a table under ``target``. A rerun overwrites the table."""

from pyspark.sql import DataFrame

from plantroom.feeds import Feed
from plantroom.operators.cleaning import rejected_rows
from plantroom.scratch import materialize
from plantroom.sources.broker import (
    decode_messages,
    cast_message_fields,
    get_undecodable_messages,
)


def quarantine_feed(
    raw: DataFrame, assets: DataFrame, feed: Feed, target: str
) -> DataFrame:
    """Write rejected rows, with all raw fields and their ``reasons``, to ``rejected_<feed>`` and return that table."""
    rejected = rejected_rows(raw, assets, feed)
    path = f"{target}/rejected_{feed.name}"
    rejected.write.parquet(path, mode="overwrite")
    return raw.sparkSession.read.schema(rejected.schema).parquet(path)


def ingest_messages(messages: DataFrame, target: str) -> DataFrame:
    """Deduplicate and decode broker messages, writing those that fail to decode to ``rejected_messages``."""
    decoded = materialize(decode_messages(messages.distinct()))
    get_undecodable_messages(decoded).hint("rebalance").write.parquet(
        f"{target}/rejected_messages", mode="overwrite"
    )
    return cast_message_fields(decoded)
