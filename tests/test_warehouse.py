"""Tests for the full refresh, SQL report and CLI against a small warehouse."""

import csv
import json
import re
from importlib.resources import files

import pytest

from plantroom.cli import main
from plantroom.feeds import ASSETS, EVENTS, TELEMETRY
from tests.rows import asset, timestamp_at, make_event, make_reading

READINGS = [
    make_reading(timestamp_at(), "0.02"),
    make_reading(timestamp_at(), "0.020"),
    make_reading(timestamp_at(days=2), "4.02", operating_mode="STANDBY"),
    make_reading(timestamp_at(days=2), "3"),
    make_reading(timestamp_at(days=2), "5"),
    make_reading(timestamp_at(), "1", asset_id="B"),
]
LOGGED_EVENTS = [make_event(f"e{i}", message="line\nbreak") for i in range(11)] + [
    make_event("e0", message="amended")
]


def write_csv_feeds(folder, readings) -> list[str]:
    """Write each feed as a spreadsheet-style CSV (CRLF, no sequence column) and return the file paths."""
    rows_by_feed = {
        ASSETS: [asset("A"), asset("B", "A"), asset("B")],
        TELEMETRY: readings,
        EVENTS: LOGGED_EVENTS,
    }
    for feed, rows in rows_by_feed.items():
        with open(folder / f"{feed.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, feed.fields)
            writer.writeheader()
            writer.writerows(rows)
    return [f"{folder}/{feed.name}.csv" for feed in rows_by_feed]


def test_cli_reports_actionable_error_for_missing_warehouse(spark, tmp_path, capsys):
    assert main(["hierarchy", str(tmp_path)]) == 1
    assert "set up or load the warehouse first" in capsys.readouterr().err
