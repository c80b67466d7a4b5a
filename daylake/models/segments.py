"""User segmentation by browsing and purchase activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.values import CART, PURCHASE, VIEW, is_type
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

ACTIVITY_COLUMNS = ("n_views", "n_carts", "n_purchases", "n_sessions")


def segment_users(events: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from least to most active.

    K-means runs on log-transformed counts so that crawlers and shared accounts do not dominate.
    Many users have identical counts, so the model is fitted on distinct feature vectors weighted
    by user count, which is a much smaller dataset with the same optimum.
    """
    users = (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("n_views"),
            F.count_if(is_type(CART)).alias("n_carts"),
            F.count_if(is_type(PURCHASE)).alias("n_purchases"),
            F.count_distinct("user_session").alias("n_sessions"),
        )
    )
    users = materialize(users, "user-activity")
    distance_exprs = [
        " + ".join(
            f"pow(log1p({name}) - {value}D, 2)"
            for name, value in zip(ACTIVITY_COLUMNS, centroid)
        )
        for centroid in sorted(_fit_centroids(users, n_segments, seed), key=sum)
    ]
    candidates = ", ".join(
        f"struct({expr} AS d, {i} AS segment)" for i, expr in enumerate(distance_exprs)
    )
    return users.selectExpr("*", f"array_min(array({candidates})).segment AS segment")


def _fit_centroids(
    users: DataFrame, n_segments: int, seed: int
) -> list[Sequence[float]]:
    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_COLUMNS))).alias(
        "features"
    )
    points = (
        users.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .sortWithinPartitions(*ACTIVITY_COLUMNS)
        .select(features, "count")
    )
    # K-means fails with fewer points than clusters, so use each point as its own centroid.
    if len(sample_rows := points.take(n_segments + 1)) <= n_segments:
        return [row.features.toArray() for row in sample_rows] or [
            [0.0] * len(ACTIVITY_COLUMNS)
        ]
    return (
        KMeans(k=n_segments, seed=seed, weightCol="count", tol=1e-2)
        .fit(points)
        .clusterCenters()
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`segment_users` on a snapshot's events."""
    return segment_users(read_events(spark, data_dir))
