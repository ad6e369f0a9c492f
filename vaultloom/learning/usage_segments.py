"""Cluster users by download volume, upload volume and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, hour, lit, log1p

from vaultloom.session import checkpoint, map_concurrently

FEATURES = ["log_received", "log_sent", "night_share"]

# Inclusive range of daytime hours in UTC; all other hours count as night.
DAY_HOURS = (6, 21)


def build_usage_profiles(traffic_df: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each user from the records in which both byte counters are valid."""
    is_night = ~hour("event").between(*DAY_HOURS)
    return (
        traffic_df.where(
            "user_id IS NOT NULL AND bytes_received >= 0 AND bytes_sent >= 0"
        )
        .groupBy("user_id")
        .agg(
            avg(log1p("bytes_received")).alias("log_received"),
            avg(log1p("bytes_sent")).alias("log_sent"),
            avg(is_night.cast("double")).alias("night_share"),
        )
    )


def cluster_users_by_usage(
    traffic_df: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each user's profile and `segment`, using k-means on features scaled to unit variance.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    """
    profiles_df = checkpoint(build_usage_profiles(traffic_df))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="unscaled").transform(
        profiles_df
    )
    scaler = StandardScaler(inputCol="unscaled", outputCol="features").fit(assembled_df)
    scaled_df = scaler.transform(assembled_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        return kmeans.fit(scaled_df)

    models = map_concurrently(traffic_df.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles_df.columns, "segment")
