"""Predict each asset's next-day fault risk with a logistic regression on the daily features."""

import json
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.files import Location

LABEL_COLUMN = "fault_next_day"

# Clip ratios and log-transform counts so that outliers from a single sensor cannot dominate the fit.
_PREDICTORS = (
    "ln(least(greatest(coalesce(vibration_ratio, 1), 0.25), 4))",
    "ln(least(greatest(coalesce(try_divide(max_vibration, avg_vibration), 1), 1), 4))",
    "double(vibration_ratio IS NULL)",
    "double(avg_vibration IS NULL)",
    "log1p(warning_count)",
    "log1p(faults_7d)",
    "log1p(reading_count)",
)


def train(features: DataFrame, artifact_dir: str) -> None:
    """Fit a model on labelled rows and save it under ``artifact_dir``. It predicts 0.5 if either class is missing."""
    train_df = _with_feature_vector(features).select("vector", LABEL_COLUMN)
    if min(_label_counts(features)) == 0:
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_PREDICTORS)))
        train_df = features.sparkSession.range(2).select(
            zero_vector.alias("vector"), F.col("id").alias(LABEL_COLUMN)
        )
    estimator = LogisticRegression(
        featuresCol="vector", labelCol=LABEL_COLUMN, regParam=0.01, tol=1e-4
    )
    estimator.fit(train_df).write().overwrite().save(f"{artifact_dir}/model")


def score(features: DataFrame, artifact_dir: str) -> DataFrame:
    """Return each row's label and predicted ``risk``, using the model saved under ``artifact_dir``."""
    scored_df = LogisticRegressionModel.load(f"{artifact_dir}/model").transform(
        _with_feature_vector(features)
    )
    return scored_df.select(
        "asset_id",
        "date",
        LABEL_COLUMN,
        vector_to_array("probability")[1].alias("risk"),
    )


def evaluate_scores(scores: DataFrame) -> dict:
    """Return the row count per class and, if both classes are present, the ROC AUC."""
    negatives, positives = _label_counts(scores)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=LABEL_COLUMN
    )
    auc = (
        evaluator.evaluate(scores.filter(f"{LABEL_COLUMN} IS NOT NULL"))
        if negatives and positives
        else None
    )
    return {
        "rows_without_fault": negatives,
        "rows_with_fault": positives,
        "area_under_roc": auc,
    }


def train_and_score(
    features: DataFrame, artifact_dir: str, holdout_days: int = 4
) -> DataFrame:
    """Score the latest day and the preceding ``holdout_days`` with a model trained on all earlier days.

    Writes the ``model`` and its holdout metrics (``quality.json``) under ``artifact_dir``.
    """
    (latest_date,) = features.agg(F.max("date")).first()
    holdout_start = latest_date and latest_date - timedelta(days=holdout_days)
    is_holdout = F.col("date") >= F.lit(holdout_start)
    train(features.filter(~is_holdout), artifact_dir)
    scores_df = score(features.filter(is_holdout), artifact_dir)
    metrics = {
        "first_scored_day": holdout_start,
        "last_scored_day": latest_date,
        **evaluate_scores(scores_df),
    }
    Location(features.sparkSession, f"{artifact_dir}/quality.json").write_text(
        json.dumps(metrics, default=str)
    )
    return scores_df


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "vector", array_to_vector(F.expr(f"array({', '.join(_PREDICTORS)})"))
    )


def _label_counts(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.selectExpr(
            f"count_if({LABEL_COLUMN} = 0)", f"count_if({LABEL_COLUMN} = 1)"
        ).first()
    )
