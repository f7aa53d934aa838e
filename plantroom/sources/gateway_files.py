"""Read gateway feed files: small, unquoted CSV files whose headers vary from file to file.

Each file is one row with its full content in ``csv_text``. A leading byte-order mark and empty lines are ignored,
lines end with LF or CRLF, and every comma is a delimiter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.feeds import TELEMETRY, Feed
from plantroom.functions.clock import MINUTE, time_bucket
from plantroom.operators.ordering import with_row_number
from plantroom.operators.relational import (
    lookup,
    global_aggregate,
    with_columns_no_pushdown,
)
from plantroom.schemas import column_names, literal_frame
from plantroom.scratch import materialize

FILE_SCHEMA = "file_id BIGINT, landed_at TIMESTAMP, file_name STRING, csv_text STRING"


def read_landing_folder(
    spark: SparkSession, folder: str, processed_df: DataFrame | None = None
) -> DataFrame:
    """Read a folder recursively into one row per file, including empty files, without opening already processed ones.

    ``processed_df`` holds the ``file_id``, ``file_name`` and ``landed_at`` from an earlier call; a file
    modified since then is treated as new. IDs continue from its highest ID, in landing order. As usual in Spark,
    files whose names start with a dot or an underscore are treated as incomplete and ignored.
    """
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    metadata_exprs = [
        "_metadata.file_path AS file_name",
        "modificationTime AS landed_at",
    ]
    # Scans skip zero-byte files, so take the names from the file listing.
    names_df = spark.createDataFrame(
        [(name,) for name in files.inputFiles()], "file_name STRING"
    )
    listing_df = names_df.withColumn(
        "file_name", F.regexp_replace("file_name", "^([^:/]+):///", "$1:/")
    )
    listing_df = listing_df.join(files.selectExpr(*metadata_exprs), "file_name", "left")

    processed_df = (
        literal_frame(spark, FILE_SCHEMA) if processed_df is None else processed_df
    )
    unprocessed_df = lookup(
        listing_df,
        processed_df.select("file_name", "landed_at"),
        ["file_name", "landed_at"],
        "left_anti",
    )
    minute_bucket = F.coalesce(time_bucket(MINUTE, "landed_at"), F.lit(-(2**40)))
    numbered_df = with_row_number(
        materialize(unprocessed_df),
        "file_id",
        [],
        ["landed_at", "file_name"],
        [minute_bucket],
    )
    new_df = materialize(
        numbered_df.withColumn(
            "file_id",
            F.col("file_id")
            + global_aggregate(processed_df, F.zeroifnull(F.max("file_id"))),
        )
    )

    files_to_read = files.filter(
        F.col("_metadata.file_path").isin(
            [name for (name,) in new_df.select("file_name").collect()]
        )
    )
    contents_df = files_to_read.selectExpr(
        metadata_exprs[0], "make_valid_utf8(string(content)) AS csv_text"
    )
    return (
        new_df.join(contents_df, "file_name", "left")
        .fillna({"csv_text": ""})
        .select(*column_names(FILE_SCHEMA))
    )


def with_header_validation(files: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Add ``header`` (column names), ``records`` (data lines) and ``verdict`` (validation result).

    A file is ``accepted`` if its header contains every feed field exactly once, and ``diverted`` otherwise.
    """
    strip_bom_sql = r"if(startswith(csv_text, '﻿'), substring(csv_text, 2), csv_text)"
    lines_df = with_columns_no_pushdown(
        files, {"lines": F.expr(rf"array_remove(split({strip_bom_sql}, r'\r?\n'), '')")}
    )
    valid_header_sql = f"forall({_field_names_sql(feed)}, name -> size(header) - size(array_remove(header, name)) = 1)"
    return lines_df.selectExpr(
        *files.columns,
        "coalesce(split(get(lines, 0), ','), array()) AS header",
        "slice(lines, 2, size(lines)) AS records",
    ).withColumn("verdict", F.expr(f"if({valid_header_sql}, 'accepted', 'diverted')"))


def check_file_schemas(files: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Report each file's missing columns, verdict, and counts of extra columns, records and malformed records."""
    return with_header_validation(files, feed).selectExpr(
        "file_id",
        "file_name",
        f"array_join(array_except({_field_names_sql(feed)}, header), ',') AS missing_columns",
        f"bigint(size(filter(header, name -> NOT array_contains({_field_names_sql(feed)}, name)))) AS extra_columns",
        "bigint(size(records)) AS record_count",
        "bigint(size(filter(records, line -> size(split(line, ',')) != size(header)))) AS malformed_records",
        "verdict",
    )


def get_diverted_files(files: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Return the files that failed header validation and must not be loaded, with their full content."""
    return (
        with_header_validation(files, feed)
        .filter("verdict = 'diverted'")
        .select(*files.columns)
    )


def get_well_formed_records(files: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Return the accepted files' well-formed records as raw rows, mapped by header, with ``file_id`` and ``record_no``."""
    field_exprs = (
        f"values[places[{index}]] AS {name}" for index, name in enumerate(feed.fields)
    )
    return (
        _explode_records(files, feed)
        .filter("size(values) = width")
        .selectExpr("file_id", "record_no", *field_exprs)
    )


def get_malformed_records(files: DataFrame, feed: Feed = TELEMETRY) -> DataFrame:
    """Return the lines in accepted files whose field count does not match the header."""
    reason_sql = (
        "if(size(values) < width, 'too_few_fields', 'too_many_fields') AS reason"
    )
    return (
        _explode_records(files, feed)
        .filter("size(values) != width")
        .selectExpr("file_id", "record_no", "line", reason_sql)
    )


def _field_names_sql(feed: Feed) -> str:
    return f"array({', '.join(map(repr, feed.fields))})"


def _explode_records(files: DataFrame, feed: Feed) -> DataFrame:
    accepted_df = with_header_validation(files, feed).filter("verdict = 'accepted'")
    layout = {
        "width": F.size("header"),
        "places": F.expr(
            f"transform({_field_names_sql(feed)}, name -> int(array_position(header, name)) - 1)"
        ),
    }
    lines_df = with_columns_no_pushdown(accepted_df, layout).selectExpr(
        "file_id", *layout, "posexplode(records) AS (index, line)"
    )
    return with_columns_no_pushdown(
        lines_df, {"values": F.split("line", ","), "record_no": F.expr("index + 1L")}
    )
