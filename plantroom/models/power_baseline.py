"""Model each asset's expected power as a linear function of temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.feeds import NORMAL_MODE


def fit_power_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least-squares regression per asset on normal-mode readings and return its coefficients and RMSE.

    All fits are computed from mergeable moments in a single aggregation. An asset needs at least
    ``min_readings`` readings and two distinct temperatures.
    """
    moments_df = (
        readings.filter(F.col("operating_mode") == NORMAL_MODE)
        .selectExpr("asset_id", "temperature AS x", "power_consumption AS y")
        .groupBy("asset_id")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            # Floating-point error in merged moments can give a constant column nonzero variance, so check min = max.
            F.expr("if(min(x) = max(x), 0, var_pop(x)) AS var_x"),
            F.expr("if(min(y) = max(y), 0, var_pop(y)) AS var_y"),
            F.expr("if(min(y) = max(y), 0, covar_pop(x, y)) AS covariance"),
        )
    )
    valid_df = moments_df.filter(f"reading_count >= {min_readings} AND var_x > 0")
    return valid_df.selectExpr("*", "covariance / var_x AS slope").selectExpr(
        "asset_id",
        "reading_count",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "sqrt(greatest(var_y - slope * covariance, 0)) AS rmse",
    )
