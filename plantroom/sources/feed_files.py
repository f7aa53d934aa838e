"""Read and write feeds as CSV files with headers or as JSON Lines.

Readers return ``ingest_seq`` and the feed fields as strings, with missing values as null. If the files
have no ``ingest_seq``, it is derived from the file path and the row's position in the file. Timestamps
that match ``time_format``, a Spark datetime pattern, are normalized to the standard format.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantroom.feeds import Feed
from plantroom.functions.parsing import normalize_timestamp_string
from plantroom.operators.cleaning import nullify_missing_values
from plantroom.operators.relational import lookup
from plantroom.scratch import materialize
from plantroom.session import SMALL_TASKS_CONF, settings

# RFC 4180, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Writer options that compress text to about a quarter of its size. Gzip is not splittable, so one task reads each file.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'

# Some exports use the unabbreviated name for the timestamp column.
_FIELD_ALIASES = {"timestamp": "ts"}

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_COUNTER_BITS = 33


class HeaderMismatch(ValueError):
    """Raised when a CSV header does not list the feed's fields in the expected order."""


def write_csv_feed(
    raw_df: DataFrame, feed: Feed, path: str, gzipped: bool = False
) -> None:
    """Write ``ingest_seq`` and the feed fields as CSV to a new directory. Nulls are written as empty fields."""
    with settings(raw_df.sparkSession, SMALL_TASKS_CONF):
        raw_df.selectExpr("ingest_seq", *feed.fields).write.options(
            **_CSV_DIALECT, **GZIP_OPTIONS if gzipped else {}
        ).csv(path)


def read_csv_feed(
    spark: SparkSession,
    feed: Feed,
    path: str,
    multiline: bool | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, preserving string values.

    One header is validated eagerly and the rest as their files are read. A record with too many or too
    few fields fails the read; use ``read_csv_records`` to keep such records. Files with line breaks in
    quoted values are not splittable, so a parallel scan detects them and all other files are split.
    Set ``multiline`` to declare whether any such files exist and skip that scan.
    """
    return _read_csv(spark, feed, path, multiline, time_format, "FAILFAST").drop(
        "malformed_record"
    )


def read_csv_records(
    spark: SparkSession,
    feed: Feed,
    path: str,
    multiline: bool | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Read like ``read_csv_feed``, but keep the raw text of records that do not match the header in ``malformed_record``.

    The fields of a malformed row may be misaligned and must not be used.
    """
    return _read_csv(spark, feed, path, multiline, time_format, "PERMISSIVE")


def field_count(column: str) -> Column:
    """Count the fields in a raw CSV record, ignoring commas inside quoted fields."""
    return (
        F.regexp_count(F.regexp_replace(column, _QUOTED_FIELD_PATTERN, ""), F.lit(","))
        + 1
    )


def write_json_feed(raw_df: DataFrame, feed: Feed, path: str) -> None:
    """Write the feed as JSON Lines to a new directory. Null fields are omitted."""
    raw_df.selectExpr("ingest_seq", *feed.fields).write.json(path)


def read_json_feed(
    spark: SparkSession,
    feed: Feed,
    path: str,
    has_ingest_seq: bool = True,
    time_format: str | None = None,
) -> DataFrame:
    """Read a JSON Lines feed, deriving ``ingest_seq`` from file order if ``has_ingest_seq`` is false.

    A line that is not a JSON object becomes a row of nulls, which the audit counts and cleaning rejects.
    """
    df = spark.read.json(
        path,
        schema=(
            f"ingest_seq BIGINT, {feed.raw_schema}"
            if has_ingest_seq
            else feed.raw_schema
        ),
    )
    sequenced_df = df if has_ingest_seq else _with_file_order(_with_file_metadata(df))
    return _normalize_feed_columns(sequenced_df, feed, time_format).selectExpr(
        "ingest_seq", *feed.fields
    )


def _read_csv(
    spark: SparkSession,
    feed: Feed,
    path: str,
    multiline: bool | None,
    time_format: str | None,
    mode: str,
) -> DataFrame:
    # charToEscapeQuoteEscaping defaults to NUL here, which would strip NUL characters from quoted values.
    dialect = {**_CSV_DIALECT, "charToEscapeQuoteEscaping": '"'}
    header = spark.read.csv(path, **dialect).columns
    if [_FIELD_ALIASES.get(name, name) for name in header] not in (
        ["ingest_seq", *feed.fields],
        list(feed.fields),
    ):
        raise HeaderMismatch(
            f"{path}: expected the {feed.name} columns {list(feed.fields)}, found {header}"
        )
    column_defs = [
        f"{name} {'BIGINT' if name == 'ingest_seq' else 'STRING'}"
        for name in (*header, "malformed_record")
    ]
    multiline_files = _find_multiline_files(spark, path) if multiline is None else []

    def read_files(**options) -> DataFrame:
        reader = spark.read.schema(", ".join(column_defs)).options(
            columnNameOfCorruptRecord="malformed_record", **options
        )
        default_df = _with_file_metadata(
            reader.csv(path, multiLine=bool(multiline), **dialect)
        )
        if not multiline_files:
            return default_df
        is_multiline_file = F.col("_path").isin(multiline_files)
        multiline_df = _with_file_metadata(reader.csv(path, multiLine=True, **dialect))
        return default_df.filter(~is_multiline_file).union(
            multiline_df.filter(is_multiline_file)
        )

    # Disable column pruning, which stops the parser from checking each record's field count.
    df = read_files(mode=mode, enforceSchema=False, columnPruning=False)
    sequenced_df = df if "ingest_seq" in header else _with_file_order(df)
    return _normalize_feed_columns(sequenced_df, feed, time_format).selectExpr(
        "ingest_seq", *feed.fields, "malformed_record"
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """List the files with multiline values. The result is no larger than the listing Spark needs to plan any scan."""
    unclosed_df = spark.read.text(path).filter(
        F.col("value").contains('"') & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    return [
        file_path
        for (file_path,) in unclosed_df.select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _normalize_feed_columns(
    df: DataFrame, feed: Feed, time_format: str | None
) -> DataFrame:
    feed_df = nullify_missing_values(df.withColumnsRenamed(_FIELD_ALIASES), feed.fields)
    return (
        feed_df.withColumn("ts", normalize_timestamp_string("ts", time_format))
        if time_format and feed.is_timed
        else feed_df
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.file_block_start AS _offset"
    )


def _with_file_order(df: DataFrame) -> DataFrame:
    """Derive ``ingest_seq`` from the rank of each row's input split and its position within that split.

    The rows are materialized first, since a later scan may be split differently. The ranking has one row per
    split. Materializing it gives the optimizer its true size, so the join does not shuffle the input rows.
    """
    split_keys = ["_path", "_offset"]
    row_position = F.monotonically_increasing_id() % 2**_ROW_COUNTER_BITS
    indexed_df = materialize(df.withColumn("_place", row_position), small_tasks=False)
    ranks_df = (
        indexed_df.select(*split_keys)
        .distinct()
        .withColumn("_rank", F.row_number().over(Window.orderBy(*split_keys)))
    )
    return lookup(indexed_df, materialize(ranks_df), split_keys).withColumn(
        "ingest_seq", F.expr(f"shiftleft(bigint(_rank), {_ROW_COUNTER_BITS}) + _place")
    )
