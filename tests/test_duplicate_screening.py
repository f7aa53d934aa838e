from plantroom.feeds import TELEMETRY
from plantroom.operators import audit, bitmaps
from plantroom.operators.cleaning import comparable_rows
from tests.rows import timestamp_at, make_reading, collect_rows, table


def make_feed_with_duplicates(spark):
    rows = [
        make_reading(humidity="1.0"),
        make_reading(humidity="1.00"),
        make_reading(humidity="2"),
    ]
    rows += [
        make_reading(ts="soon"),
        make_reading(ts="later"),
        make_reading(ts="soon"),
        make_reading(ts="NA"),
        make_reading(ts=""),
    ]
    return table(
        spark,
        "raw_telemetry",
        rows + [make_reading(ts=timestamp_at(hours=hours)) for hours in range(1, 200)],
    )


def test_only_duplicate_candidates_are_grouped_by_all_columns(spark, monkeypatch):
    compared_counts = []

    def comparable_rows_spy(raw, feed):
        compared_counts.append(raw.count())
        return comparable_rows(raw, feed)

    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    monkeypatch.setattr(audit, "comparable_rows", comparable_rows_spy)
    groups = audit.find_duplicate_rows(make_feed_with_duplicates(spark), TELEMETRY)
    assert collect_rows(groups, "first_seq", "last_seq", "surplus_rows") == [
        (1, 2, 1),
        (4, 6, 1),
        (7, 8, 1),
    ]
    assert compared_counts == [7]


def test_large_feed_metrics_avoid_hash_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    metrics = audit.feed_metrics(make_feed_with_duplicates(spark), TELEMETRY)
    expected = {
        "total_records": 207,
        "duplicates": 3,
        "invalid_timestamps_count": 5,
        "missing_values.ts": 2,
    }
    assert expected.items() <= dict(metrics.collect()).items()
    metrics.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
