"""Tests for streaming jobs with late-arriving data, duplicates and restarts."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from plantroom.streaming.closed_hours import ClosedHours
from plantroom.streaming.events import EventBursts, FaultAlerts
from plantroom.streaming.metrics import SiteMetrics
from plantroom.streaming.telemetry import (
    AssetStatus,
    CleanReadings,
    HourlyEnergy,
    LateArrivals,
)
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    date_at,
    make_event,
    datetime_at,
    make_reading,
    make_registry,
    collect_rows,
    collect_values,
)


class StreamingJobRunner:
    """Writes input files for a streaming job and restarts the job after each file."""

    def __init__(self, folder, job, *table_names):
        self.job = job
        self.sources = [folder / name for name in table_names]
        self.progress = folder / "progress"
        self.rows_sent = 0
        for source in self.sources:
            source.mkdir()

    def send(self, *rows, source=0):
        folder = self.sources[source]
        pq.write_table(
            make_arrow_table(folder.name, rows, self.rows_sent + 1),
            folder / f"{self.rows_sent}.parquet",
        )
        self.rows_sent += len(rows)
        return self.restart()

    def restart(self):
        self.job.start(
            *map(str, self.sources), progress=str(self.progress)
        ).awaitTermination()
        return collect_rows(self.job.table())

    def lose_last_commit(self):
        """Simulate a crash between the table writes and the checkpoint commit, then restart the job."""
        last_commit = max(
            self.progress.glob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return self.restart()


def test_drops_duplicates_and_keeps_new_readings_arriving_a_year_late(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path,
        CleanReadings(spark, str(tmp_path), make_registry(spark)),
        "raw_telemetry",
    )
    runner.send(
        make_reading(humidity="ERR"),
        make_reading(timestamp_at(days=365)),
        make_reading(None),
    )
    result = runner.send(
        make_reading(humidity="ERR", power="4.0"),
        make_reading(humidity="--"),
        make_reading("NA"),
    )
    assert [row[0] for row in result] == [
        datetime_at(),
        datetime_at(),
        datetime_at(days=365),
    ]
    assert runner.lose_last_commit() == result
    assert collect_rows(runner.job.readings.quarantined(), "ingest_seq", "reasons") == [
        (3, "invalid_time")
    ]


def test_late_reading_updates_hourly_aggregate(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path,
        HourlyEnergy(spark, str(tmp_path), make_registry(spark)),
        "raw_telemetry",
    )
    runner.send(make_reading(), make_reading(timestamp_at(days=9)))
    result = runner.send(make_reading(), make_reading(timestamp_at(minutes=59), "8"))
    assert [(row[0], *row[-2:]) for row in result] == [
        (datetime_at(), 6, 3),
        (datetime_at(days=9), 4, 1),
    ]
    assert runner.lose_last_commit() == result


def test_closed_hours_are_immutable_and_every_reading_is_closed_open_or_late(
    spark, tmp_path
):
    job = ClosedHours(
        spark, str(tmp_path), make_registry(spark), delay=timedelta(hours=2)
    )
    runner = StreamingJobRunner(tmp_path, job, "raw_telemetry")
    closing_batch, third_batch, fourth_batch = (
        {"landed_at": datetime_at(days=day)} for day in (1, 1.5, 2)
    )
    on_time_readings = [
        make_reading(),
        make_reading(timestamp_at(hours=3), **closing_batch),
        make_reading(power="8", **closing_batch),
    ]
    result = runner.send(
        make_reading(**third_batch),
        *on_time_readings,
        make_reading(power="16", **third_batch),
    )
    assert [(row[0], *row[-3:]) for row in result] == [(datetime_at(), 2, 6, 3)]
    assert runner.lose_last_commit() == result

    published_files = set(tmp_path.glob("closed_hours/*/*/*"))
    assert (
        runner.send(
            make_reading(power="16", **fourth_batch),
            make_reading(power="32", **fourth_batch),
        )
        == result
    )
    assert set(tmp_path.glob("closed_hours/*/*/*")) == published_files != set()
    assert collect_values(job.late_readings(), "power_consumption") == [16, 32]
    assert collect_values(job.open_hours(), "hour_timestamp") == [datetime_at(hours=3)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path,
        CleanReadings(spark, str(tmp_path), make_registry(spark)),
        "raw_telemetry",
    )
    runner.job.max_increment_bytes = 1
    pq.write_table(
        make_arrow_table("raw_telemetry", [make_reading(power="9")], 100),
        runner.sources[0] / "backlog.parquet",
    )
    runner.send(make_reading())
    assert collect_values(runner.job.readings.clean(), "load_id") == [0, 1]


def test_late_arrivals_are_detected_per_batch_and_reported_once(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path, LateArrivals(spark, str(tmp_path)), "raw_telemetry"
    )
    other_batch_reading = make_reading(
        timestamp_at(days=-9), landed_at=datetime_at(hours=2)
    )
    batch = [
        make_reading(timestamp_at(days=-1, seconds=-1), ingest_seq=1),
        make_reading(timestamp_at(days=-1)),
        make_reading(power="x"),
    ]
    result = runner.send(*batch, other_batch_reading)
    assert result == [
        (1, datetime_at(hours=1), "A", datetime_at(days=-1, seconds=-1), datetime_at())
    ]
    assert runner.lose_last_commit() == runner.send(*batch) == result


def test_asset_is_marked_silent_when_other_assets_advance_event_time(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path,
        AssetStatus(spark, str(tmp_path), make_registry(spark)),
        "raw_telemetry",
    )
    assert runner.send(
        make_reading(power="9"),
        make_reading(temperature="30"),
        make_reading(timestamp_at(days=5), asset_id="ghost"),
    ) == [
        ("A", "reporting", datetime_at(), 30, 9),
        ("B", "never_reported", None, None, None),
    ]
    result = runner.send(
        make_reading(timestamp_at(hours=-1), "99"),
        make_reading(timestamp_at(hours=25), asset_id="B"),
    )
    assert result == [
        ("A", "silent", datetime_at(), 30, 9),
        ("B", "reporting", datetime_at(hours=25), 20, 4),
    ]
    assert runner.lose_last_commit() == result


def test_late_fault_backdates_alert(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path, FaultAlerts(spark, str(tmp_path), make_registry(spark)), "raw_events"
    )
    daily_faults = [make_event(f"e{day}", timestamp_at(days=day)) for day in range(11)]
    assert runner.send(*daily_faults) == [("A", datetime_at(days=10), 11)]
    assert runner.send(daily_faults[0], make_event("late", timestamp_at(days=-21))) == [
        ("A", datetime_at(days=9), 11)
    ]
    assert (
        runner.send(make_event("same instant", timestamp_at(days=9)))
        == runner.lose_last_commit()
        == [("A", datetime_at(days=9), 12)]
    )

    alert_files = set(tmp_path.glob("fault_alerts/*/*"))
    assert runner.send(make_event("after the alert", timestamp_at(days=20))) == [
        ("A", datetime_at(days=9), 12)
    ]
    assert set(tmp_path.glob("fault_alerts/*/*")) == alert_files != set()


def test_late_event_merges_bursts_spanning_multiple_days(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path, EventBursts(spark, str(tmp_path), make_registry(spark)), "raw_events"
    )
    alarms = [
        make_event(f"f{i}", timestamp_at(minutes=20 + 25 * i), event_type="Alarm")
        for i in range(300)
    ]
    assert (
        len(
            runner.send(
                make_event("before midnight", timestamp_at(minutes=-20)), *alarms
            )
        )
        == 2
    )
    merged_bursts = runner.send(make_event("bridge", timestamp_at()), alarms[0])
    assert merged_bursts == [
        ("A", datetime_at(minutes=-20), datetime_at(minutes=20 + 25 * 299), 302, 2)
    ]
    assert runner.lose_last_commit() == merged_bursts


def test_site_metrics_do_not_wait_for_the_slower_stream(spark, tmp_path):
    runner = StreamingJobRunner(
        tmp_path,
        SiteMetrics(spark, str(tmp_path), make_registry(spark)),
        "raw_telemetry",
        "raw_events",
    )
    assert runner.send(make_event("e1"), source=1) == [(date_at(0), "SITE_N", 0, 0, 1)]
    assert runner.send(make_reading()) == [(date_at(0), "SITE_N", 1, 20, 1)]
