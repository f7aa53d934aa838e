"""Detect readings that pass the fixed range checks but are anomalous for their equipment.

Both detectors compare a reading with the baseline for the same asset and operating mode.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantroom.functions.clock import utc_date
from plantroom.operators.relational import lookup
from plantroom.scratch import materialize

MIN_SAMPLES = 30

_GROUP_KEYS = ("asset_id", "operating_mode")
_UNIVARIATE_MEASURES = ("temperature", "vibration", "power_consumption")

# Each measure is conditioned on the preceding ones, so the two non-nullable measures come first.
_MULTIVARIATE_MEASURES = (
    "temperature",
    "power_consumption",
    "pressure",
    "vibration",
    "humidity",
)

# The 99.9th percentile of the chi-squared distribution with one to five degrees of freedom.
_CHI_SQUARED_THRESHOLDS = (10.828, 13.816, 16.266, 18.467, 20.515)

# Shrinks correlations towards 0 and floors the residual variance, so no measure is fully explained by the others.
_SHRINKAGE = 0.02

# The drift baseline covers up to four preceding weeks and requires at least one full weekly cycle.
_BASELINE_DAYS = 28
_MIN_BASELINE_DAYS = 7
_MIN_SAMPLES_PER_DAY = 8
# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def detect_sensor_anomalies(readings: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Return one row per reading and measure whose absolute z-score exceeds ``z_threshold``."""
    projected_df = readings.select(
        "ingest_seq", "ts", *_GROUP_KEYS, *_UNIVARIATE_MEASURES
    )
    valid_df = materialize(projected_df.filter("operating_mode IS NOT NULL"))
    baseline_df = materialize(
        valid_df.groupBy(*_GROUP_KEYS).agg(*_baseline_aggregates(_UNIVARIATE_MEASURES))
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {_z_score(name)}" for name in _UNIVARIATE_MEASURES
    )
    return (
        lookup(valid_df, baseline_df, _GROUP_KEYS)
        .filter(
            " OR ".join(
                f"abs({_z_score(name)}) > {z_threshold}"
                for name in _UNIVARIATE_MEASURES
            )
        )
        .selectExpr(
            "*",
            f"stack({len(_UNIVARIATE_MEASURES)}, {stack_args}) AS (measure, value, z_score)",
        )
        .filter(F.abs("z_score") > z_threshold)
        .select("ingest_seq", "measure", "asset_id", "ts", "value", "z_score")
    )


def fit_multivariate_baseline(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit a baseline model with one row of scoring parameters per asset and operating mode.

    Means and standard deviations are per asset, because equipment of the same type varies in size.
    Correlations are pooled by asset type and stored as the Cholesky factor of the correlation matrix.
    An asset with too few samples of a measure falls back to the statistics for its type in that mode.
    """
    pairs = {
        f"r_{j}_{i}": (a, b)
        for (i, a), (j, b) in combinations(enumerate(_MULTIVARIATE_MEASURES), 2)
    }
    moments_df = readings.groupBy(*_GROUP_KEYS).agg(
        F.expr("count(*) AS readings"),
        *_baseline_aggregates(_MULTIVARIATE_MEASURES),
        *(
            F.expr(
                f"struct(count({name}) AS n, var_pop({name}) AS variance) AS of_{name}"
            )
            for name in _MULTIVARIATE_MEASURES
        ),
        *(F.expr(f"covar_samp({a}, {b}) AS {name}") for name, (a, b) in pairs.items()),
    )
    corr_df = moments_df.withColumns(
        {r: F.expr(f"{r} / spread_{a} / spread_{b}") for r, (a, b) in pairs.items()}
    )
    stats_df = materialize(
        lookup(corr_df, assets.select("asset_id", "asset_type"), ["asset_id"])
    )
    pooled_corr_df = stats_df.groupBy("asset_type").agg(
        *(
            F.expr(
                f"sum({name} * readings) / sum(readings) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in pairs
        )
    )
    return lookup(
        _with_type_fallback(stats_df), _cholesky_factors(pooled_corr_df), ["asset_type"]
    )


def score_multivariate_anomalies(
    readings: DataFrame,
    model: DataFrame,
    drift_days: int = 3,
    drift_threshold: float = 1.0,
) -> DataFrame:
    """Score each reading for multivariate anomalies and gradual drift.

    ``anomaly_score`` is the Mahalanobis distance from the baseline, and ``is_anomaly`` flags scores above
    the 99.9th percentile expected for normal readings. ``drift_score`` uses the same distance to measure how far
    the asset's last ``drift_days`` fall outside the range of its earlier days, which covers weekly seasonality.
    It uses medians to be robust to outliers and single anomalous days, and is null until there is enough
    history. ``anomaly_score`` is null when there is too little data even at the asset type level.
    """
    df = readings.withColumn("date", utc_date())
    drift_df = materialize(_compute_daily_drift(df, model, drift_days))
    z_scores = {
        f"z_{index}": F.expr(_z_score(name))
        for index, name in enumerate(_MULTIVARIATE_MEASURES)
    }
    scored_df = _with_mahalanobis_distance(
        lookup(df, drift_df, [*_GROUP_KEYS, "date"]).withColumns(z_scores),
        "anomaly_score",
    )
    degrees_of_freedom = " + ".join(f"int({z} IS NOT NULL)" for z in z_scores)
    return scored_df.selectExpr(
        "ingest_seq",
        "asset_id",
        "asset_type",
        "ts",
        "anomaly_score",
        f"pow(anomaly_score, 2) > get(array{_CHI_SQUARED_THRESHOLDS}, {degrees_of_freedom} - 1) IS TRUE AS is_anomaly",
        "drift_score",
        f"drift_score > {drift_threshold} IS TRUE AS is_drifting",
    )


def _with_type_fallback(group_stats: DataFrame) -> DataFrame:
    """Return each group's means and standard deviations, falling back to its type and mode for small samples."""
    type_keys = ["asset_type", "operating_mode"]
    agg_exprs = []
    select_exprs = []
    for name in _MULTIVARIATE_MEASURES:
        count = f"nullif(sum(of_{name}.n), 0)"
        mean = f"sum(of_{name}.n * mean_{name}) / {count}"
        variance = f"sum(of_{name}.n * (of_{name}.variance + pow(mean_{name}, 2))) / {count} - pow({mean}, 2)"
        is_valid = f"{count} >= {MIN_SAMPLES} AND {variance} BETWEEN 1e-12 * pow({mean}, 2) + 1e-300 AND 1e300"
        agg_exprs += [
            f"{mean} AS type_mean_{name}",
            f"if({is_valid}, sqrt({variance}), NULL) AS type_spread_{name}",
        ]
        for column in (f"mean_{name}", f"spread_{name}"):
            select_exprs.append(
                f"if(of_{name}.n < {MIN_SAMPLES}, type_{column}, {column}) AS {column}"
            )
    type_stats_df = group_stats.groupBy(*type_keys).agg(*map(F.expr, agg_exprs))
    return lookup(group_stats, type_stats_df, type_keys).selectExpr(
        *_GROUP_KEYS, "asset_type", *select_exprs
    )


def _compute_daily_drift(
    readings: DataFrame, model: DataFrame, drift_days: int
) -> DataFrame:
    """Return the model parameters and ``drift_score`` for each asset, mode and day with readings."""
    quartiles_template = "if(count({0}) >= {1}, percentile_approx({0}, array(0.25, 0.5, 0.75), 1000), NULL) AS {0}"
    daily_df = readings.groupBy(*_GROUP_KEYS, "date").agg(
        *(
            F.expr(quartiles_template.format(name, _MIN_SAMPLES_PER_DAY))
            for name in _MULTIVARIATE_MEASURES
        )
    )
    date_window = Window.partitionBy(*_GROUP_KEYS).orderBy(F.unix_date("date"))
    recent = date_window.rangeBetween(1 - drift_days, 0)
    baseline = date_window.rangeBetween(1 - drift_days - _BASELINE_DAYS, -drift_days)

    def score_drift(name: str) -> Column:
        p50 = F.col(name)[1]
        robust_std = (F.col(name)[2] - F.col(name)[0]) / _STANDARD_NORMAL_IQR
        current = _median(F.collect_list(p50).over(recent))
        clamped = F.greatest(
            F.min(p50).over(baseline), F.least(current, F.max(p50).over(baseline))
        )
        has_history = (F.count(p50).over(baseline) >= _MIN_BASELINE_DAYS) & (
            F.count(p50).over(recent) == drift_days
        )
        return F.when(
            has_history,
            F.try_divide(
                current - clamped, _median(F.collect_list(robust_std).over(baseline))
            ),
        )

    scores_df = daily_df.withColumns(
        {f"z_{i}": score_drift(name) for i, name in enumerate(_MULTIVARIATE_MEASURES)}
    )
    drift_df = _with_mahalanobis_distance(
        lookup(scores_df, model, _GROUP_KEYS, "left"), "drift_score"
    )
    return drift_df.selectExpr(*model.columns, "date", "drift_score")


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), (F.size(values) / 2).cast("int"))


def _baseline_aggregates(measures: tuple[str, ...]) -> list[Column]:
    """Build aggregates for each measure's mean and, given enough non-constant samples, its standard deviation."""
    exprs = []
    for name in measures:
        stddev = f"stddev_samp({name})"
        is_valid = f"count({name}) >= {MIN_SAMPLES} AND min({name}) < max({name}) AND {stddev} < double('Infinity')"
        exprs += [
            f"avg({name}) AS mean_{name}",
            f"if({is_valid} AND {stddev} > 0, {stddev}, NULL) AS spread_{name}",
        ]
    return [F.expr(expr) for expr in exprs]


def _z_score(measure: str) -> str:
    return f"({measure} - mean_{measure}) / spread_{measure}"


def _cholesky_factors(correlations: DataFrame) -> DataFrame:
    """Compute the lower-triangular Cholesky factor ``l_i_j`` of each asset type's correlation matrix ``r_i_j``."""
    factors_df = correlations
    for i in range(len(_MULTIVARIATE_MEASURES)):
        for j in range(i + 1):
            dot_product = " + ".join(
                ["0", *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))]
            )
            if j == i:
                entry = f"sqrt(greatest(1 - ({dot_product}), {_SHRINKAGE}))"
            else:
                entry = f"(coalesce(r_{i}_{j}, 0) * {1 - _SHRINKAGE} - ({dot_product})) / l_{j}_{j}"
            factors_df = factors_df.selectExpr("*", f"{entry} AS l_{i}_{j}")
    return factors_df.select(
        "asset_type", *(name for name in factors_df.columns if name.startswith("l_"))
    )


def _with_mahalanobis_distance(df: DataFrame, output_col: str) -> DataFrame:
    """Add the Mahalanobis distance of the ``z_i`` columns, computed by forward substitution.

    ``surprise_i`` is the standardized residual of a measure given the preceding ones, or 0 if ``z_i`` is null.
    """
    indices = range(len(_MULTIVARIATE_MEASURES))
    residuals_df = df
    for i in indices:
        expected = " + ".join(["0", *(f"l_{i}_{k} * surprise_{k}" for k in range(i))])
        residual = f"(z_{i} - ({expected})) / l_{i}_{i}"
        residuals_df = residuals_df.selectExpr(
            "*", f"coalesce({residual}, 0) AS surprise_{i}"
        )
    first_non_null = f"coalesce({', '.join(f'z_{i}' for i in indices)})"
    sum_sq = " + ".join(f"pow(surprise_{i}, 2)" for i in indices)
    return residuals_df.selectExpr(
        *df.columns,
        f"if({first_non_null} IS NULL, NULL, sqrt({sum_sq})) AS {output_col}",
    )
