"""Tests for file and message formats. All malformed input is synthetic."""

import json
import os
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from plantroom.feeds import EVENTS, TELEMETRY
from plantroom.plans.intake import ingest_messages
from plantroom.session import settings
from plantroom.sources import feed_files, gateway_files
from plantroom.sources.broker import decode_messages
from tests.rows import make_event, collect_rows, table, collect_values

EVENT_HEADER = "event_id,timestamp,asset_id,event_type,severity,message\n"
TELEMETRY_HEADER = ",".join(TELEMETRY.fields)


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (feed_files.write_csv_feed, feed_files.read_csv_feed),
        (feed_files.write_json_feed, feed_files.read_json_feed),
    ],
)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, write, read):
    chars = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "水",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "".join(text) for size in (1, 2, 3) for text in product(chars, repeat=size)
    ] + ["long, " * 50_000]
    raw_df = table(
        spark, "raw_events", [make_event(text, message=text) for text in texts]
    )
    write(raw_df, EVENTS, f"{tmp_path}/export")
    assert (
        set(collect_rows(read(spark, EVENTS, f"{tmp_path}/export")))
        ^ set(collect_rows(raw_df.drop("landed_at")))
        == set()
    )


@pytest.mark.parametrize("multiline", [True, False, None])
def test_csv_without_sequence_column_is_ordered_by_file_name_and_line(
    spark, tmp_path, multiline
):
    event_ids = [f"e{i}" for i in range(600)]
    for name, file_event_ids in (
        ("b 2.csv", event_ids[200:]),
        ("a%.csv", event_ids[:200]),
    ):
        (tmp_path / name).write_text(
            EVENT_HEADER
            + "".join(f"{event_id},,,,,NA\n" for event_id in file_event_ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_rows(
            feed_files.read_csv_feed(spark, EVENTS, str(tmp_path), multiline)
        )
    assert [row[1:] for row in rows] == [
        (event_id, None, None, None, None, None) for event_id in event_ids
    ]


def test_only_multiline_csv_files_are_read_in_a_single_partition(spark, tmp_path):
    (tmp_path / "a %.csv").write_text(
        EVENT_HEADER + 'e,,5" pipe,,,"two\nlines"\n' * 200
    )
    (tmp_path / "b.csv").write_text(
        EVENT_HEADER + 'e,,5" pipe,,,"one ""line"""\n' * 200
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        events_df = feed_files.read_csv_feed(spark, EVENTS, str(tmp_path))
        rows = collect_rows(
            events_df.selectExpr("ingest_seq", "message", "spark_partition_id()")
        )
    assert [message for _, message, _ in rows] == ["two\nlines"] * 200 + [
        'one "line"'
    ] * 200
    assert [
        len({partition_id for _, _, partition_id in file_rows})
        for file_rows in (rows[:200], rows[200:])
    ] == [1, 6]


@pytest.mark.parametrize("message", ["plain", '"two\nlines"'])
def test_malformed_records_are_flagged_or_raise_regardless_of_column_pruning(
    spark, tmp_path, message
):
    (tmp_path / "events.csv").write_text(
        f"{EVENT_HEADER}long,,,,,,\nfine,,,,,{message}\nshort,\n"
    )
    records_df = feed_files.read_csv_records(spark, EVENTS, str(tmp_path))
    assert collect_values(
        records_df.filter("malformed_record IS NOT NULL"), "event_id"
    ) == ["long", "short"]
    with pytest.raises((PySparkException, Py4JJavaError), match="events.csv"):
        feed_files.read_csv_feed(spark, EVENTS, str(tmp_path)).select(
            "event_id"
        ).collect()


@pytest.mark.parametrize(
    ("pattern", "text"),
    [
        ("dd.MM.yyyy HH:mm", "09.03.2025 02:30"),
        ("yyyy-MM-dd'T'HH:mm:ssXXX", "2025-03-09T04:30:00+02:00"),
    ],
)
def test_custom_format_timestamps_are_normalized_to_utc(spark, tmp_path, pattern, text):
    (tmp_path / "events.csv").write_text(f"{EVENT_HEADER}e1,{text},,,,\ne2,never,,,,\n")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        events_df = feed_files.read_csv_feed(
            spark, EVENTS, str(tmp_path), time_format=pattern
        )
        assert collect_values(events_df, "ts") == ["2025-03-09 02:30:00", "never"]


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        "ts,event_id,asset_id,event_type,severity,message\n"
    )
    with pytest.raises(feed_files.HeaderMismatch):
        feed_files.read_csv_feed(spark, EVENTS, str(tmp_path))


def test_header_mismatch_in_one_of_multiple_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(EVENT_HEADER + "e1,,,,,\n" * 9)
    (tmp_path / "b.csv").write_text(
        EVENT_HEADER.replace("severity", "level") + "e2,,,,,\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="b.csv"):
        feed_files.read_csv_feed(spark, EVENTS, str(tmp_path)).collect()


def test_payload_must_be_a_single_strict_json_object(spark, tmp_path):
    valid_payloads = ["{}", ' {\n"ts": "t"} ', '{"ts": "a", "ts": "b"}']
    malformed_payloads = [
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{}x",
        '{"ts": "',
        "{'ts': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    messages = [
        {"topic": "events", "payload": payload}
        for payload in valid_payloads + malformed_payloads
    ] + [{"topic": "ping", "payload": "{}"}]
    decoded_df = ingest_messages(
        table(spark, "broker_messages", messages), str(tmp_path)
    )

    expected_statuses = (
        ["ok"] * len(valid_payloads)
        + ["malformed"] * len(malformed_payloads)
        + ["unknown_topic"]
    )
    assert [
        status for _, status in collect_rows(decoded_df, "message_id", "status")
    ] == expected_statuses
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_messages")
    assert [
        payload for _, payload in collect_rows(rejected_df, "message_id", "payload")
    ] == [*malformed_payloads, "{}"]


def test_decoder_matches_strict_json_parser_on_single_character_mutations(spark):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_payload = '{"ts":"a\\u0041","message":{"a":[1,true,"b"]},"other":["c",{"d":-1.5}],"severity":10}'
    edits = product(range(len(valid_payload) + 1), (0, 1), ["", *'"\\,:[]{}x0-. \n'])
    payloads = {
        valid_payload[:pos] + char + valid_payload[pos + num_deleted :]
        for pos, num_deleted, char in edits
    }
    decoded_df = decode_messages(
        table(
            spark,
            "broker_messages",
            [{"topic": "events", "payload": p} for p in payloads],
        )
    )
    assert collect_values(decoded_df.filter("status = 'ok'"), "payload") == sorted(
        filter(is_json_object, payloads)
    )


def test_extracts_only_top_level_keys_exactly_matching_topic_schema(spark, tmp_path):
    fields = {
        "sensor_id": 7,
        "site_id": {"a": [True]},
        "ASSET_ID": "A",
        "temperature": " 2e1",
        "humidity": 4.5,
    }
    message = {
        "topic": "telemetry",
        "message_id": 1,
        "payload": json.dumps({**fields, "pressure": [1], "message": "m"}),
    }
    decoded_df = ingest_messages(
        table(spark, "broker_messages", [message, message]), str(tmp_path)
    )
    assert collect_rows(
        decoded_df,
        "sensor_id",
        "site_id",
        "asset_id",
        "temperature",
        "humidity",
        "pressure",
        "message",
    ) == [("7", '{"a":[true]}', None, 20, 4.5, None, None)]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = ["1.10", "20260101.10", "1e999", "-0", '{"a":[1.50,"2.50"]}']
    messages = [
        {
            "topic": "events",
            "payload": f'{{"message": "\\" 7.0,", "event_id": {literal} }}',
        }
        for literal in literals
    ]
    decoded_df = decode_messages(table(spark, "broker_messages", messages))
    assert collect_rows(decoded_df, "event_id", "message") == sorted(
        (literal, '" 7.0,') for literal in literals
    )


def test_schema_check_diverts_missing_or_duplicate_fields_and_accepts_extra_fields(
    spark,
):
    csv_texts = [
        f"\N{BYTE ORDER MARK}{TELEMETRY_HEADER},battery,battery\r\n\r\n{',' * 12}\r\n,\n",
        f"{TELEMETRY_HEADER},ts",
        TELEMETRY_HEADER.replace("ts,site_id", "TS"),
        "\n",
    ]
    result_df = gateway_files.check_file_schemas(
        table(spark, "landed_files", [{"csv_text": text} for text in csv_texts])
    )
    assert collect_rows(result_df.drop("file_name")) == [
        (1, "", 2, 2, 1, "accepted"),
        (2, "", 0, 0, 0, "diverted"),
        (3, "ts,site_id", 1, 0, 0, "diverted"),
        (4, TELEMETRY_HEADER, 0, 0, 0, "diverted"),
    ]


def test_landing_folder_files_are_ingested_once_with_unique_ids(spark, tmp_path):
    contents = {
        "first.csv": b"one\r\ntwo\xff",
        "UP.CSV": b"x",
        "notes 1%.txt": b"not telemetry",
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (1e9, 1e9))
    initial_df = gateway_files.read_landing_folder(spark, str(tmp_path))
    expected_texts = ["", "x", "one\r\ntwo\N{REPLACEMENT CHARACTER}", "not telemetry"]
    assert collect_rows(initial_df, "file_id", "csv_text") == list(
        enumerate(expected_texts, 1)
    )

    (tmp_path / "empty.csv").write_text("filled")
    incremental_df = gateway_files.read_landing_folder(spark, str(tmp_path), initial_df)
    assert collect_rows(incremental_df, "file_id", "csv_text") == [(5, "filled")]
