"""Tests for dimensions, aggregates and standard queries against hand-calculated results."""

from datetime import date, datetime

from plantroom.operators import activity, aggregates, consumption, star
from tests.rows import (
    asset,
    timestamp_at,
    date_at,
    make_event,
    make_clean_events,
    datetime_at,
    make_reading,
    make_clean_readings,
    make_registry,
    collect_rows,
    table,
    collect_values,
)


def test_dim_time_uses_monday_week_start_and_calendar_year(spark):
    dim_time = star.build_dim_time(
        make_clean_readings(spark, [make_reading("2024-01-07 13:00:00")]),
        make_clean_events(spark, [make_event("e1", "2024-12-30 00:00:01")]),
    )
    assert collect_rows(dim_time) == [
        (datetime(2024, 1, 7, 13), 13, 7, 6, 1, 1, 2024, 1),
        (datetime(2024, 12, 30, 0, 0, 1), 0, 30, 0, 1, 12, 2024, 0),
    ]


def test_reading_duration_defaults_to_15_minutes_and_is_configurable(spark):
    readings = make_clean_readings(
        spark,
        [
            make_reading(timestamp_at(), "100"),
            make_reading(timestamp_at(minutes=1), "100"),
        ],
    )
    assert collect_values(aggregates.hourly_energy(readings), "energy_kwh") == [50]
    assert collect_values(
        aggregates.hourly_energy(readings, reading_hours=0.5), "energy_kwh"
    ) == [100]


def test_energy_uses_reading_site_and_all_event_types_use_registry_site(spark):
    readings = make_clean_readings(
        spark, [make_reading(site_id="SITE_S"), make_reading(site_id=None)]
    )
    events = make_clean_events(
        spark, [make_event("e1", event_type="Warning"), make_event(None)]
    )
    assert collect_rows(
        aggregates.site_metrics(readings, events, make_registry(spark))
    ) == [
        (date_at(0), "SITE_N", 0, 0, 1),
        (date_at(0), "SITE_S", 1, 20, 0),
    ]
    assert collect_rows(aggregates.asset_metrics(readings, events)) == [
        (date_at(0), "A", 2, 20, 1)
    ]


def test_event_only_day_lowers_mean_temperature(spark):
    readings = make_clean_readings(
        spark,
        [
            make_reading(),
            make_reading(timestamp_at(hours=1)),
            make_reading(asset_id="B"),
        ],
    )
    metrics = aggregates.asset_metrics(
        readings, make_clean_events(spark, [make_event("e1", timestamp_at(days=3))])
    )
    assert collect_rows(activity.asset_kpis(metrics, "A")) == [("A", 2, 10, 1)]
    history = activity.asset_daily_history(metrics, make_registry(spark), "A")
    assert collect_rows(history, "day_no", "date") == [(1, date_at(0)), (2, date_at(3))]


def test_asset_and_building_utilization_handle_null_mode_differently(spark):
    readings = make_clean_readings(
        spark,
        [
            make_reading(),
            make_reading(operating_mode=None),
            make_reading(timestamp_at(days=1), operating_mode=None),
        ],
    )
    daily = aggregates.daily_asset_utilization(readings)
    assert collect_rows(daily, "date", "utilization_rate") == [
        (date_at(0), 1),
        (date_at(1), None),
    ]
    assert collect_values(
        activity.hourly_building_utilization(readings), "utilization_percentage"
    ) == [0, 50]
    assert collect_values(
        activity.hourly_building_utilization(readings, limit=1), "hour_timestamp"
    ) == [datetime_at()]


def test_top_energy_assets_are_ranked_by_exactly_rounded_energy(spark):
    assets = make_registry(spark, asset("A"), asset("B"), asset("C"))
    rows = [
        make_reading(power="4.02"),
        make_reading(power="4.05", asset_id="B"),
        make_reading(power="4.019", asset_id="C"),
    ]
    top_assets = consumption.top_energy_assets(
        make_clean_readings(spark, rows, assets), assets, count=2
    )
    assert collect_rows(top_assets, "position", "asset_id", "total_energy_kwh") == [
        (1, "A", 1.01),
        (2, "B", 1.01),
    ]


def test_spike_requires_over_50_percent_increase_from_previous_day_with_energy(spark):
    daily_power = {
        "after a pause": [(0, "400"), (2, "604")],
        "exactly half": [(0, "0.6"), (1, "0.9")],
        "from 0": [(0, "0"), (1, "9")],
    }
    rows = [
        make_reading(timestamp_at(days=day), power, site_id=site)
        for site in daily_power
        for day, power in daily_power[site]
    ]
    spikes = consumption.find_site_energy_spikes(make_clean_readings(spark, rows))
    assert collect_rows(spikes) == [("after a pause", date_at(2), 100, 151, 51)]


def test_asset_is_silent_only_after_more_than_24_hours(spark):
    assets = make_registry(spark, *map(asset, "ABCD"))
    rows = [
        make_reading(timestamp_at(days=1)),
        make_reading(timestamp_at(), asset_id="B"),
        make_reading(timestamp_at(seconds=-1), asset_id="C"),
    ]
    silent_assets = activity.silent_assets(
        make_clean_readings(spark, rows, assets), assets
    )
    assert collect_rows(silent_assets, "asset_id", "last_reported_time") == [
        ("C", datetime_at(seconds=-1)),
        ("D", None),
    ]


def test_local_dates_respect_dst_and_fall_back_to_utc(spark):
    sites = table(
        spark,
        "site_directory",
        [
            {"site_id": "SITE_N", "timezone": "Europe/London"},
            {"site_id": "X", "timezone": "CET"},
        ],
    )
    rows = [
        make_reading("2025-03-29 23:30:00"),
        make_reading("2025-03-30 23:30:00"),
        make_reading("2025-03-30 23:30:00", site_id="X"),
    ]
    assert collect_rows(
        consumption.compute_local_day_site_energy(
            make_clean_readings(spark, rows), sites
        ),
        "zone_used",
        "local_date",
    ) == [
        ("Europe/London", date(2025, 3, 29)),
        ("Europe/London", date(2025, 3, 31)),
        ("UTC", date(2025, 3, 30)),
    ]


def test_energy_rollup_distinguishes_null_location_from_subtotal(spark):
    rollup = consumption.compute_energy_rollup(
        make_clean_readings(
            spark, [make_reading(power="12"), make_reading(building_id=None)]
        )
    )
    assert collect_rows(
        rollup, "level", "building_id", "energy_kwh", "share_of_parent"
    ) == [
        ("asset", None, 1, 1),
        ("asset", "BLDG_1", 3, 1),
        ("building", None, 1, 0.25),
        ("building", "BLDG_1", 3, 0.75),
        ("site", None, 4, 1),
        ("total", None, 4, None),
    ]
