import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from plantroom.functions.clock import hour_of_day, utc_date, truncate_to_utc_hour
from plantroom.functions.energy import rounded_quotient
from plantroom.functions.parsing import (
    MISSING_MARKERS,
    null_if_missing,
    strip_white_space,
    to_instant,
    to_number,
)
from plantroom.session import settings
from tests.rows import collect_rows


def apply_to_texts(spark, column_fn, texts) -> dict:
    return dict(
        collect_rows(
            spark.createDataFrame(pa.table({"text": list(texts)})).select(
                "text", column_fn("text")
            )
        )
    )


def test_only_exact_missing_markers_become_null(spark):
    expected = {
        **dict.fromkeys(MISSING_MARKERS),
        **{text: text for text in (" ", "na", "Null", "NA ", "None")},
    }
    assert apply_to_texts(spark, null_if_missing, expected) == expected


def test_to_number_matches_decimal_pattern_for_all_short_strings(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    texts = (
        "".join(chars)
        for length in range(5)
        for chars in product("1.e-+ d\t", repeat=length)
    )
    expected = {
        text: float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    }
    assert apply_to_texts(spark, to_number, expected) == expected


def test_to_number_rejects_non_finite_values_and_unsupported_formats(spark):
    expected = dict.fromkeys(
        [
            "NaN",
            "inf",
            "-Infinity",
            "1e999",
            "-1e999",
            "0x1p3",
            "1,5",
            "1_000",
            "١٢",
            "5\n",
        ]
    )
    assert apply_to_texts(spark, to_number, expected) == expected


def test_to_instant_requires_exact_format_and_valid_datetime(spark):
    invalid_texts = [
        *(
            "2024",
            "2024-02-29",
            "2024-02-29T00:00:00",
            " 2024-02-29 00:00:00",
            "2024-02-29 00:00:00\n",
        ),
        *(
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "0000-01-01 00:00:00",
        ),
    ]
    expected = {
        **dict.fromkeys(invalid_texts),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert apply_to_texts(spark, to_instant, expected) == expected


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        df = spark.createDataFrame(
            pa.table({"text": [str(pre_epoch_ts), str(dst_gap_ts)]})
        )
        actual = collect_rows(
            df.select(to_instant("text").alias("ts")).select(
                "ts", utc_date(), truncate_to_utc_hour(), hour_of_day()
            )
        )
    assert actual == [
        (ts, ts.date(), ts.replace(minute=0, second=0), ts.hour)
        for ts in (pre_epoch_ts, dst_gap_ts)
    ]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a b\xa0\n": "a b", "\N{IDEOGRAPHIC SPACE}a": "a", "  ": ""}
    assert apply_to_texts(spark, strip_white_space, expected) == expected


def test_rounded_quotient_avoids_double_rounding(spark):
    dividends = pa.array(
        [Decimal("3.015"), Decimal("3.014999999999")], pa.decimal128(28, 12)
    )
    df = spark.createDataFrame(pa.table({"dividend": dividends}))
    quotient = rounded_quotient(F.col("dividend"), F.lit(3).cast("decimal(28, 12)"))
    assert collect_rows(df.select(quotient)) == [(1.0,), (1.01,)]
