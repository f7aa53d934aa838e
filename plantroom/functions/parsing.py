"""Strict parsers for raw feed fields. Malformed input returns null instead of raising an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that devices and exports use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

STANDARD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain cast would also accept hex numbers, type suffixes, bare years and time zone offsets.
_NUMBER_REGEX = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_REGEX = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_OUTER_WHITESPACE_REGEX = r"(?U)^\s++|(?<!\s)\s++\z"


def null_if_missing(column: str) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN {column} NOT IN ({markers}) THEN {column} END")


def to_number(column: str) -> Column:
    """Parse a finite decimal literal as a double. Sign, decimal point, exponent and surrounding spaces are optional."""
    cast_expr = f"try_cast(CASE WHEN {column} RLIKE r'{_NUMBER_REGEX}' THEN {column} END AS DOUBLE)"
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing twice.
    return F.expr(f"nanvl({cast_expr} % double('Infinity'), NULL)")


def to_instant(
    column: str, formats: Sequence[str] = (STANDARD_TIMESTAMP_FORMAT,)
) -> Column:
    """Parse a timestamp that exactly matches one of the Spark datetime patterns and is a valid date and time.

    Uses the first matching pattern. Patterns without a time zone assume UTC, and fractional seconds are dropped.
    """

    def parse_with_format(pattern: str) -> Column:
        if pattern == STANDARD_TIMESTAMP_FORMAT:
            return F.expr(
                f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_REGEX}' THEN try_cast({column} || 'Z' AS TIMESTAMP) END"
            )
        return F.when(
            F.col(column).rlike(_datetime_pattern_to_regex(pattern)),
            F.timestamp_seconds(_parse_epoch_seconds(column, pattern)),
        )

    return F.coalesce(*map(parse_with_format, formats))


def normalize_timestamp_string(column: str, pattern: str) -> Column:
    """Convert strings matching a Spark datetime pattern to the standard UTC format read by ``to_instant``.

    Other strings are unchanged. Patterns without a time zone or offset assume UTC. Fractional seconds are dropped.
    """
    return F.coalesce(
        format_epoch_seconds(_parse_epoch_seconds(column, pattern)), column
    )


def format_epoch_seconds(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a canonical UTC timestamp string."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(secs=epoch_seconds)
    ).cast("string")


def strip_white_space(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` does not remove tabs."""
    return F.regexp_replace(column, _OUTER_WHITESPACE_REGEX, "")


def _parse_epoch_seconds(column: str, pattern: str) -> Column:
    has_zone = re.search("[VOXxZz]", re.sub("'[^']*'", "", pattern))
    text, zoned_pattern = (
        (F.col(column), pattern)
        if has_zone
        else (F.concat(column, F.lit(" Z")), f"{pattern} X")
    )
    return F.unix_seconds(F.try_to_timestamp(text, F.lit(zoned_pattern)))


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Build a regex that rejects wrong-case literals and signed or zero years, which Spark's parser accepts."""
    token_regexes = {
        "yyyy": r"(?!0000)\d{4}",
        **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), r"\d\d"),
        "[": "(?:",
        "]": ")?",
    }

    def token_to_regex(match: re.Match) -> str:
        token = match.group()
        return token_regexes.get(
            token, r"\S+?" if token.isalpha() else re.escape(token.strip("'") or "'")
        )

    return "^" + re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern) + r"\z"
