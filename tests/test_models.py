"""Tests comparing approximations with exact values, and models with held-out or synthetic ground truth."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantroom.models import (
    anomalies,
    fault_risk,
    features,
    load_profiles,
    power_baseline,
)
from plantroom.operators import summaries
from plantroom.scratch import materialize
from plantroom.sources.raw_tables import RawTables
from tests.rows import (
    asset,
    timestamp_at,
    date_at,
    make_event,
    make_clean_events,
    make_reading,
    make_clean_readings,
    make_registry,
    collect_rows,
    table,
    collect_values,
)


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return RawTables(spark, sample_folder)


@pytest.fixture(scope="module")
def sample_readings(sample):
    return materialize(sample.readings)


@pytest.fixture(scope="module")
def sample_features(sample, sample_readings):
    return materialize(
        features.build_asset_day_features(sample_readings, sample.events)
    )


def test_active_sensor_estimates_approximate_distinct_counts_including_totals(spark):
    readings = spark.range(240_000).selectExpr(
        "string(id % 2) AS site_id",
        "timestamp_seconds(id) AS ts",
        "string(id % 50001) AS sensor_id",
    )
    sensor_dates = readings.selectExpr("site_id", "to_date(ts) AS date", "sensor_id")
    exact_counts = collect_rows(
        sensor_dates.cube("site_id", "date").agg(F.count_distinct("sensor_id"))
    )
    assert collect_rows(summaries.estimate_active_sensors(readings)) == [
        (*key, pytest.approx(count, rel=0.05)) for *key, count in exact_counts
    ]


def test_percentile_rank_error_is_within_tolerance(sample, sample_readings):
    readings_pdf = (
        sample_readings.join(sample.assets.select("asset_id", "asset_type"), "asset_id")
        .toArrow()
        .to_pandas()
    )
    for row in summaries.estimate_measure_percentiles(
        sample_readings, sample.assets
    ).collect():
        group = readings_pdf[
            readings_pdf.asset_type.fillna("") == (row.asset_type or "")
        ][row.measure].dropna()
        assert row.value_count == len(group)
        for name, quantile in summaries.PERCENTILES.items():
            assert (group < row[name]).sum() <= (quantile + 0.002) * len(group) + 1
            assert (group <= row[name]).sum() >= (quantile - 0.002) * len(group) - 1


def test_all_null_measure_has_no_percentiles(spark):
    assets = make_registry(spark, asset("A", asset_type=None))
    readings = make_clean_readings(
        spark, [make_reading(humidity=None, pressure="ERR", vibration=None)], assets
    )
    assert collect_rows(summaries.estimate_measure_percentiles(readings, assets)) == [
        (None, "power_consumption", 1, 4, 4, 4, 4),
        (None, "temperature", 1, 20, 20, 20, 20),
    ]


def test_features_use_calendar_day_lookback_and_only_label_uses_future_data(spark):
    readings = [
        make_reading(timestamp_at(days=day), vibration=vibration)
        for day, vibration in ((0, "9"), (1, "2"), (8, "3"), (12, "1"))
    ]
    events = [
        make_event("too old", timestamp_at(days=1)),
        make_event("counts", timestamp_at(days=2)),
        make_event("tomorrow", timestamp_at(days=9)),
    ]
    features_df = features.build_asset_day_features(
        make_clean_readings(spark, readings), make_clean_events(spark, events)
    )
    assert collect_rows(
        features_df, "date", "vibration_ratio", "faults_7d", "fault_next_day"
    )[2:] == [
        (date_at(8), 1.5, 1, 1),
        (date_at(12), 1 / 3, 1, None),
    ]


def test_fault_risk_holdout_auc_meets_threshold_and_is_saved(sample_features, tmp_path):
    scores = (
        fault_risk.train_and_score(sample_features, str(tmp_path)).toArrow().to_pandas()
    )
    positive_scores, negative_scores = (
        scores.risk[scores.fault_next_day == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    assert scores.date.nunique() == 5 and scores.risk.between(0, 1).all()
    assert auc >= 0.8
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_fault_risk_does_not_leak_holdout_labels_into_training(
    sample_features, tmp_path
):
    holdout_start = sorted(set(collect_values(sample_features, "date")))[-5]
    without_training_faults = sample_features.where(
        f"fault_next_day = 0 OR date >= '{holdout_start}'"
    )
    assert (
        len(
            set(
                collect_values(
                    fault_risk.train_and_score(without_training_faults, str(tmp_path)),
                    "risk",
                )
            )
        )
        == 1
    )


def test_power_baselines_fit_linear_and_constant_data(spark):
    rows = [
        make_reading(power=str(7 + 2 * degrees + residual), temperature=str(degrees))
        for degrees in range(15)
        for residual in (-1, 1)
    ]
    rows += [
        make_reading(power="0.1", temperature=str(degrees), asset_id="B")
        for degrees in range(30)
    ]
    assert collect_rows(
        power_baseline.fit_power_baselines(make_clean_readings(spark, rows))
    ) == [
        ("A", 30, pytest.approx(2), pytest.approx(7), pytest.approx(1)),
        ("B", 30, 0, pytest.approx(0.1), 0),
    ]


def test_assets_cluster_by_local_time_load_profile_regardless_of_scale(spark, tmp_path):
    peak_hours_by_pattern = {
        "early": range(6),
        "office": range(8, 17),
        "evening": range(18, 24),
        "always": range(24),
    }
    rows = [
        make_reading(
            timestamp_at(hours=hour - utc_offset),
            str(scale * (9 if hour in peak_hours else 1) + hour % 2 / 9),
            asset_id=f"{pattern} {scale}",
            site_id=site,
        )
        for pattern, peak_hours in peak_hours_by_pattern.items()
        for scale, site, utc_offset in (
            (1, None, 0),
            (5, "SITE_N", 9),
            (40, "SITE_N", 9),
        )
        for hour in range(24)
    ]
    assets = make_registry(
        spark,
        *(asset(asset_id) for asset_id in {"A", *(row["asset_id"] for row in rows)}),
    )
    sites = table(
        spark, "site_directory", [{"site_id": "SITE_N", "timezone": "Asia/Tokyo"}]
    )
    profiles = load_profiles.compute_load_profiles(
        make_clean_readings(spark, [*rows, make_reading()], assets), sites
    )
    assignments = (
        load_profiles.cluster_profiles(profiles, str(tmp_path))
        .join(profiles, "asset_id")
        .toArrow()
        .to_pandas()
    )

    assert (
        len(assignments) == 12
        and collect_values(spark.read.parquet(f"{tmp_path}/mean_profiles"), "assets")
        == [3] * 4
    )
    for _, members in assignments.groupby("cluster"):
        vectors = np.stack(members.profile)
        assert members.asset_id.str.split().str[0].nunique() == 1
        assert list(members.distance) == pytest.approx(
            np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
        )


def test_clustering_assigns_sample_assets_to_nearest_centroid_and_reduces_variance(
    sample, sample_readings, tmp_path
):
    profiles = load_profiles.compute_load_profiles(
        sample_readings, sample.table("site_directory")
    )
    assignments = (
        load_profiles.cluster_profiles(profiles, str(tmp_path))
        .join(profiles, "asset_id")
        .toArrow()
        .to_pandas()
    )
    vectors, (clusters, assigned_indices) = np.stack(assignments.profile), np.unique(
        assignments.cluster, return_inverse=True
    )
    squared_distances = np.stack(
        [
            ((vectors - vectors[assignments.cluster == cluster].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for cluster in clusters
        ]
    )
    assert (
        len(clusters) == 4
        and (squared_distances.argmin(axis=0) == assigned_indices).mean() >= 0.95
    )
    assert (assignments.distance**2).sum() <= 0.7 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_detects_injected_drift_and_anomaly_missed_by_univariate_checks(spark):
    rng = np.random.default_rng(0)
    num_readings = 20 * 48
    rows = []
    for asset_id in "AB":
        load = rng.normal(size=num_readings)
        values = pd.DataFrame(
            rng.normal(size=(num_readings, 3)) + 50,
            columns=["humidity", "pressure", "vibration"],
        )
        values["temperature"], values["power"] = 20 + load, 50 + 5 * load + rng.normal(
            size=num_readings
        )
        if asset_id == "A":
            values.loc[100, ["temperature", "power"]] = 22, 40
            values.loc[101, "humidity"] = None
        else:
            values["vibration"] += np.clip(np.arange(num_readings) / 48 - 16, 0, None)
        rows += [
            make_reading(timestamp_at(minutes=30 * step), asset_id=asset_id, **row)
            for step, row in values.astype(str).iterrows()
        ]
    readings = materialize(
        make_clean_readings(spark, [*rows, make_reading(operating_mode="RARE")])
    )
    scored = anomalies.score_multivariate_anomalies(
        readings, anomalies.fit_multivariate_baseline(readings, make_registry(spark))
    )
    scores = scored.toArrow().to_pandas().set_index("ingest_seq")
    drifting = scores[scores.is_drifting]

    assert 101 not in collect_values(
        anomalies.detect_sensor_anomalies(readings), "ingest_seq"
    )
    assert (
        scores.anomaly_score.idxmax() == 101
        and scores.is_anomaly[101]
        and scores.is_anomaly.mean() < 0.01
    )
    assert list(scores.index[scores.anomaly_score.isna()]) == [len(rows) + 1]
    assert set(drifting.asset_id) == {"B"}
    assert (
        date_at(17)
        <= drifting.ts.min().date()
        <= drifting.ts.max().date()
        == date_at(19)
    )


def test_drift_ignores_weekly_seasonality_and_outliers_and_new_asset_uses_type_baseline(
    spark,
):
    rng = np.random.default_rng(1)
    rows = []
    for asset_id, hour in product("ABCDEF", range(21 * 24)):
        is_weekend = hour // 24 % 7 >= 5
        noise = rng.normal(size=5)
        values = {
            "temperature": 22 - 4 * is_weekend + noise[0],
            "power": 1900 if hour % 97 == 0 else 60 - 30 * is_weekend + noise[1],
        }
        values |= dict(zip(("humidity", "pressure", "vibration"), 50 + noise[2:]))
        rows.append(
            make_reading(
                timestamp_at(hours=hour),
                asset_id=asset_id,
                **{key: str(value) for key, value in values.items()},
            )
        )
    rows += [
        {**rows[1], "asset_id": "new"},
        {**rows[2], "asset_id": "new", "vibration": "70"},
    ]
    assets = make_registry(spark, *map(asset, [*"ABCDEF", "new"]))
    readings = materialize(make_clean_readings(spark, rows, assets))
    model = anomalies.fit_multivariate_baseline(readings, assets)
    scores = (
        anomalies.score_multivariate_anomalies(readings, model).toArrow().to_pandas()
    )

    assert scores.drift_score.notna().mean() > 0.5 and not scores.is_drifting.any()
    assert scores.anomaly_score.notna().all()
    assert list(
        scores[scores.asset_id == "new"].sort_values("ingest_seq").is_anomaly
    ) == [False, True]
