"""Cluster trends by their shares of positive, neutral and negative posts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, var_pop

from moodline.functions.scores import POLARITIES
from moodline.operators.dynamics import polarity_counts
from moodline.sources.folders import materialize

SHARE_COLUMNS = [f"{name}_share" for name in POLARITIES]

_MAX_FIT_ATTEMPTS = 10


def polarity_profiles(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Compute the ``SHARE_COLUMNS`` for each tag with at least ``min_posts`` posts."""
    counts = posts.groupBy("tag").agg(count("*").alias("posts"), *polarity_counts())
    shares = (
        (col(name) / col("posts")).alias(share_col)
        for name, share_col in zip(POLARITIES, SHARE_COLUMNS)
    )
    return counts.filter(col("posts") >= min_posts).select("tag", *shares)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile a k-means ``cluster``, numbered from 0 in order from most negative to most positive."""
    profiles = materialize(profiles, "profiles")
    centroids = [
        list(row)
        for row in profiles.select(*SHARE_COLUMNS).distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = [
            centroid.tolist()
            for centroid in _fit_best_kmeans(profiles, num_clusters).clusterCenters()
        ]
    centroids.sort(key=lambda centroid: (centroid[0] - centroid[-1], centroid))
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    return profiles.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with restarts, since it can converge to a poor local optimum.

    Returns the first model with no empty clusters that explains at least half the variance, or else the best attempt.
    """
    features = profiles.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    total_sum_of_squares = profiles.agg(
        count("*") * sum(map(var_pop, SHARE_COLUMNS))
    ).first()[0]
    candidates = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, tol=1e-4, maxIter=200).fit(features)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        if not num_empty and model.summary.trainingCost <= total_sum_of_squares / 2:
            return model
        candidates.append((num_empty, model.summary.trainingCost, seed, model))
    return min(candidates)[-1]


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (col(share_col) - value) ** 2
        for share_col, value in zip(SHARE_COLUMNS, centroid)
    )
