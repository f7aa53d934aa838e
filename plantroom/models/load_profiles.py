"""Cluster assets by daily load profile to find equipment running outside normal operating hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantroom.operators.relational import lookup
from plantroom.operators.zones import with_local_time
from plantroom.scratch import materialize

HOURS = range(24)


def compute_load_profiles(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each asset's mean power by local hour, normalized to a mean of 1.

    Only assets with readings in all 24 hours and a positive mean power get a ``profile``.
    """
    local_time_df = with_local_time(readings, sites)
    hourly_df = local_time_df.groupBy("asset_id", "local_hour").agg(
        F.avg("power_consumption").alias("kw")
    )
    pivot_exprs = ", ".join(
        f"max(kw) FILTER (WHERE local_hour = {hour})" for hour in HOURS
    )
    return (
        hourly_df.groupBy("asset_id")
        .agg(
            F.expr(f"array({pivot_exprs}) AS by_hour"),
            F.expr("avg(kw) AS level"),
            F.expr("count(*) AS hours"),
        )
        .filter(f"hours = {len(HOURS)} AND level > 0")
        .selectExpr("asset_id", "transform(by_hour, kw -> kw / level) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, artifact_dir: str, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each asset to a k-means ``cluster`` and compute its Euclidean ``distance`` to the centroid.

    Overwrites the ``mean_profiles`` table under ``artifact_dir`` with the centroids.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        clustered_df = profiles.withColumn("cluster", F.lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        estimator = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=50, tol=1e-3, seed=seed
        )
        clustered_df = estimator.fit(features_df).transform(features_df)

    means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.expr("count(*) AS assets"), F.expr(f"array({means}) AS mean_profile")
    )
    centroids_path = f"{artifact_dir}/mean_profiles"
    centroids_df.write.parquet(centroids_path, mode="overwrite")
    saved_df = profiles.sparkSession.read.schema(centroids_df.schema).parquet(
        centroids_path
    )
    sum_sq = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in HOURS
    )
    return lookup(clustered_df, saved_df, ["cluster"]).selectExpr(
        "asset_id", "cluster", f"sqrt({sum_sq}) AS distance"
    )
