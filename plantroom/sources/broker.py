"""Decode the message broker's JSON payloads into feed rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import ENVELOPE_COLUMNS, EVENTS, TELEMETRY, Feed
from plantroom.functions.parsing import to_number
from plantroom.operators.cleaning import nullify_missing_values
from plantroom.operators.relational import with_columns_no_pushdown

MESSAGE_SCHEMA = f"{ENVELOPE_COLUMNS}, topic STRING, payload STRING"

# Topic names match feed names.
TOPICS = (TELEMETRY, EVENTS)

_FIELDS = tuple(dict.fromkeys(name for feed in TOPICS for name in feed.fields))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Captures the text before the next numeric value, then the value itself, which Spark would otherwise reformat as a double.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding ``status`` and the fields of both feeds as strings (null when absent).

    The status is ``unknown_topic``, ``malformed`` if the payload is not a single complete JSON object, or ``ok``.
    Numbers keep their original formatting.
    """
    hashed_df = messages.withColumn("_seal", F.expr("'#' || xxhash64(payload)"))
    parsed_df = with_columns_no_pushdown(
        hashed_df, {f"_{feed.name}": _parse(feed) for feed in TOPICS}
    )
    records_df = parsed_df.withColumns(
        {f"_{feed.name}": _record_if_well_formed(f"_{feed.name}") for feed in TOPICS}
    )
    status_cases = " ".join(
        f"WHEN '{feed.name}' THEN if(_{feed.name} IS NULL, 'malformed', 'ok')"
        for feed in TOPICS
    )
    field_exprs = (f"{_field_text_sql(name)} AS {name}" for name in _FIELDS)
    return records_df.selectExpr(
        *messages.columns,
        f"CASE topic {status_cases} ELSE 'unknown_topic' END AS status",
        *field_exprs,
    )


def extract_feed_rows(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's successfully decoded messages as envelope columns followed by the raw feed fields."""
    feed_df = decoded_df.filter(f"status = 'ok' AND topic = '{feed.name}'")
    return feed_df.selectExpr("message_id", "received_at", *feed.fields)


def get_undecodable_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their original payload and ``status``."""
    return decoded_df.filter("status != 'ok'").select(
        "message_id", "received_at", "topic", "payload", "status"
    )


def cast_message_fields(decoded_df: DataFrame) -> DataFrame:
    """Convert missing values to null and cast measures to numbers, without validating them."""
    string_columns = [name for name in _FIELDS if name not in TELEMETRY.measures]
    typed_df = nullify_missing_values(decoded_df, string_columns).withColumns(
        {name: to_number(name) for name in TELEMETRY.measures}
    )
    return typed_df.selectExpr(
        "message_id", "topic", "status", *_FIELDS
    ).withColumnRenamed("ts", "ts_text")


def _field_text_sql(name: str) -> str:
    """Build SQL that reads a field from either topic's record, strips number markers and unquotes nested numbers."""
    field_sql = f"coalesce({', '.join(f'_{feed.name}.{name}' for feed in TOPICS if name in feed.fields)})"
    markers = ["""'"<' || _seal""", """_seal || '>"'""", "'<' || _seal", "_seal || '>'"]
    return reduce(lambda acc, marker: f"replace({acc}, {marker})", markers, field_sql)


def _parse(feed: Feed) -> Column:
    """Parse the payload as the first element of an array, followed by a sentinel containing the payload hash.

    Numbers are first quoted as strings and wrapped in markers built from that hash.
    """
    quoted = F.regexp_replace(
        "payload",
        F.lit(_NEXT_NUMBER_PATTERN),
        F.expr("""concat('$1"<', _seal, '$2', _seal, '>"')"""),
    )
    wrapped = F.concat(
        F.lit('{"items":['), quoted, F.lit(',{"ts":"'), "_seal", F.lit('"}]}')
    )
    schema = f"items ARRAY<STRUCT<{feed.raw_schema}>>, corrupt STRING"
    return F.when(
        F.col("topic") == feed.name, F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )


def _record_if_well_formed(column: str) -> Column:
    """Return the parsed record, or null if Spark only accepted the payload through lenient parsing.

    The parser skips invalid values, which sets ``corrupt``. It also ignores trailing content after the first
    complete value, in which case the sentinel hash is missing from the second array element.
    """
    return F.expr(
        f"if({column}.corrupt IS NULL AND get({column}.items, 1).ts = _seal, get({column}.items, 0), NULL)"
    )
