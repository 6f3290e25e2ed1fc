"""Cluster repositories into profiles by popularity, growth, push recency, team size and release count."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    get,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from repotide.domain import PUSH_HORIZON_DAYS
from repotide.functions.constants import constant
from repotide.functions.scores import clamp
from repotide.operators.concurrency import run_concurrently
from repotide.operators.lineage import checkpoint_and_count

PROFILES = 6

# These metrics are long-tailed, so they are log-transformed.
_SKEWED_METRICS = ("stars", "stars_per_day", "contributor_count", "release_count")
_FEATURE_INDICES = range(len(_SKEWED_METRICS) + 1)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 2


def health_profiles(repo_metrics: DataFrame, num_clusters: int = PROFILES) -> DataFrame:
    """Run k-means on five standardised metrics and return each repository's ``profile`` and centroid ``distance``."""
    log_metrics = (log1p(greatest(name, lit(0))) for name in _SKEWED_METRICS)
    feature_array = array(*log_metrics, clamp("days_since_push", 0, PUSH_HORIZON_DAYS))
    points, count = checkpoint_and_count(
        repo_metrics.select("id", feature_array.alias("point"))
    )
    if not count:
        return points.selectExpr("id", "0 AS profile", "0D AS distance")
    points = _standardise_features(points).withColumn(
        "features", array_to_vector(col("point"))
    )
    # MLlib's block solver fails when there are fewer points than clusters.
    k_means = partial(
        KMeans, k=num_clusters, predictionCol="profile", tol=0.01, solver="row"
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(k_means(seed=seed).fit, points) for seed in range(_KMEANS_RUNS)),
    )
    assignments, used_clusters = _with_distance(
        min(models, key=lambda model: model.summary.trainingCost).transform(points)
    )

    # With few distinct points, k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
    for empty_cluster in sorted(set(range(num_clusters)) - used_clusters):
        farthest = assignments.orderBy(desc("distance"), "id").first()
        if farthest.distance < 1e-9:
            break
        new_cluster = when(
            col("point") == lit(farthest.point), empty_cluster
        ).otherwise(col("profile"))
        assignments, _ = _with_distance(assignments.withColumn("profile", new_cluster))
    return assignments.select("id", "profile", "distance")


def _aggregate_per_feature(aggregate: Callable[[Column], Column]) -> Column:
    return array(*(aggregate(get("point", index)) for index in _FEATURE_INDICES))


def _standardise_features(points: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    stddev_expr = _aggregate_per_feature(
        lambda value: when(F.max(value) > F.min(value), stddev_pop(value))
    )
    means, stddevs = points.agg(_aggregate_per_feature(avg), stddev_expr).first()
    z_scores = (
        (
            (get("point", index) - means[index]) / stddevs[index]
            if stddevs[index]
            else lit(0.0)
        )
        for index in _FEATURE_INDICES
    )
    return points.withColumn("point", array(*z_scores))


def _with_distance(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each point's Euclidean ``distance`` to its centroid, and also return the ids of the non-empty clusters."""
    centroids = dict(
        assignments.groupBy("profile").agg(_aggregate_per_feature(avg)).collect()
    )
    centroid_array = constant(
        [centroids.get(cluster) for cluster in range(max(centroids) + 1)],
        "array<array<double>>",
    )
    squared_diffs = (
        (get("point", index) - get(centroid_array, "profile")[index]) ** 2
        for index in _FEATURE_INDICES
    )
    return assignments.withColumn("distance", sqrt(sum(squared_diffs))), set(centroids)
