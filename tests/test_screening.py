"""Tests that cleaning a large feed avoids shuffling its rows and matches the small-feed result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantroom.feeds import EVENTS, TELEMETRY
from plantroom.operators import bitmaps, cleaning
from plantroom.plans.silver import SilverFeed
from tests.awkward import make_edge_case_tables
from tests.rows import timestamp_at, make_reading, make_registry, table, collect_values


@pytest.mark.parametrize("feed", [TELEMETRY, EVENTS], ids=lambda feed: feed.name)
def test_prefiltered_cleaning_matches_exact_checks_without_shuffle(
    spark, monkeypatch, capsys, feed
):
    rows_by_table = make_edge_case_tables()
    raw = table(spark, f"raw_{feed.name}", rows_by_table[f"raw_{feed.name}"])
    assets = cleaning.build_asset_registry(
        table(spark, "raw_assets", rows_by_table["raw_assets"])
    )
    transforms = (cleaning.clean_rows, cleaning.rejected_rows)
    exact_results = [transform(raw, assets, feed) for transform in transforms]

    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    prefiltered_results = [transform(raw, assets, feed) for transform in transforms]
    for actual, expected in zip(prefiltered_results, exact_results):
        assert actual.dtypes == expected.dtypes
        assert Counter(actual.collect()) == Counter(expected.collect()) != Counter()
    prefiltered_results[0].explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_prefiltered_load_deduplicates_across_loads_and_is_idempotent(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(bitmaps, "FEW_ROWS", 0)
    rows = [
        make_reading(humidity="1.0"),
        make_reading(sensor_id="NA"),
        make_reading(humidity="1.00"),
        make_reading(sensor_id=None),
    ]
    rows += [
        make_reading(humidity="2"),
        make_reading(ts=timestamp_at(days=1)),
        make_reading(asset_id="unlisted"),
    ]
    raw = table(spark, "raw_telemetry", rows)
    silver = SilverFeed(spark, str(tmp_path), TELEMETRY)
    for load_id in (0, 1, 1):
        silver.add(
            raw.filter(f"int(ingest_seq > 2) = {load_id}"),
            make_registry(spark),
            load_id,
        )
    assert collect_values(silver.clean(), "ingest_seq") == [1, 2, 5, 6]
    assert collect_values(silver.quarantined(), "ingest_seq") == [7]


@pytest.mark.parametrize(
    ("max_pages", "most_caught"), [(bitmaps.MAX_PAGES, 3000), (1, 10_000)]
)
def test_bitmap_filter_has_no_false_negatives_at_any_load_factor(
    spark, monkeypatch, tmp_path, max_pages, most_caught
):
    monkeypatch.setattr(bitmaps, "MAX_PAGES", max_pages)
    bitmap_filter = bitmaps.BitmapFilter(
        spark.range(2000).select(F.xxhash64("id")), str(tmp_path)
    )
    matched_ids = collect_values(
        bitmap_filter.catch(spark.range(20_000), F.xxhash64("id")), "id"
    )
    assert set(range(2000)) <= set(matched_ids) and len(matched_ids) < most_caught
