"""Cluster stations into microclimates by their daily temperature profiles."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.functions.evaluation import evaluate_once
from isotherm.functions.numeric import array_sum
from isotherm.operators.readings import readings
from isotherm.sources.workspace import materialize

_SUBCLUSTERS_PER_CLUSTER = 16
_NUM_RESTARTS = 40

# Converged once no centroid moves by more than this many degrees; there is no iteration limit.
_TOLERANCE = 1e-3


def build_station_profiles(stored: DataFrame) -> DataFrame:
    """Return the mean reading per local hour of day, for stations that cover all 24 hours."""
    hour = clock.hour_of_day(clock.hour_number("timestamp")).alias("hour_of_day")
    # Round so that identical series get identical means regardless of summation order.
    means = readings(stored).groupBy("station_id", hour)
    means = means.agg(F.round(F.avg("temperature"), 10).alias("mean"))
    profile = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"]
    return (
        means.groupBy("station_id")
        .agg(profile.alias("profile"))
        .filter(F.size("profile") == 24)
    )


def climate_clusters(stored: DataFrame, count: int = 4, seed: int = 1) -> DataFrame:
    """Group stations by profile into `count` clusters, each identified by its smallest station ID.

    A single k-means run often converges to a poor local optimum, and every restart rescans all
    stations. Spark therefore runs k-means once with a much larger k, and only the merging of those
    subclusters is restarted. The best merge initialises a final run over the station profiles.
    """
    profiles_df = materialize(build_station_profiles(stored))
    if profiles_df.isEmpty():
        assignments_df = profiles_df.withColumn("cluster", F.lit(0))
    else:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than requested clusters.
        kmeans = KMeans(
            k=count * _SUBCLUSTERS_PER_CLUSTER, initSteps=count, solver="row", seed=seed
        )
        subcluster_model = (
            kmeans.setTol(_TOLERANCE).setMaxIter(2**31 - 1).fit(features_df)
        )
        centroids = np.array(subcluster_model.clusterCenters())
        sizes = np.array(subcluster_model.summary.clusterSizes)
        merged_labels = F.lit(_merge(centroids, sizes[: len(centroids)], count, seed))
        assignments_df = subcluster_model.transform(features_df).withColumn(
            "cluster", F.get(merged_labels, "prediction")
        )
        assignments_df = _refine_clusters(profiles_df, assignments_df)

    clusters_df = assignments_df.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"), _centroid()
    )
    # Safe to broadcast: `clusters_df` has at most `count` rows.
    return assignments_df.join(F.broadcast(clusters_df), "cluster").select(
        "station_id",
        (array_sum(F.col("profile")) / 24).alias("profile_mean"),
        "cluster_id",
        F.sqrt(_squared_distance(F.col("centre"))).alias("distance"),
    )


def _centroid() -> Column:
    return F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24))).alias(
        "centre"
    )


def _squared_distance(centre: Column) -> Column:
    return array_sum(F.zip_with("profile", centre, lambda x, y: F.pow(x - y, 2)))


def _refine_clusters(profiles_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Run Lloyd's algorithm until the centroids converge or a cluster would become empty."""

    def compute_centroids(df: DataFrame) -> np.ndarray:
        rows = sorted(df.groupBy("cluster").agg(_centroid()).collect())
        return np.array([row.centre for row in rows])

    centroids = compute_centroids(assignments_df)
    max_shift = np.inf
    while max_shift > _TOLERANCE:
        distances = F.transform(F.lit(centroids.tolist()), _squared_distance)
        nearest_cluster = evaluate_once(
            distances, lambda values: F.array_position(values, F.array_min(values))
        )
        reassigned_df = profiles_df.withColumn("cluster", nearest_cluster)
        if len(new_centroids := compute_centroids(reassigned_df)) < len(centroids):
            break
        assignments_df, centroids, max_shift = (
            reassigned_df,
            new_centroids,
            np.abs(new_centroids - centroids).max(),
        )
    return assignments_df


def _merge(points: np.ndarray, sizes: np.ndarray, count: int, seed: int) -> list[int]:
    """Label the subclusters using the best of several weighted k-means runs on their centroids."""
    rng = np.random.default_rng(seed)
    non_empty_indices = np.flatnonzero(sizes)
    count = min(count, len(non_empty_indices))

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[int]]:
        initial_indices = rng.choice(non_empty_indices, count, replace=False)
        labels = compute_squared_distances(points[initial_indices]).argmin(axis=1)
        labels[initial_indices] = np.arange(count)
        while True:
            weights = (labels == np.arange(count)[:, None]) * sizes
            distances = compute_squared_distances(
                weights @ points / weights.sum(axis=1, keepdims=True)
            )
            cost = (distances * weights.T).sum()
            new_labels = distances.argmin(axis=1)
            has_improved = distances.min(axis=1) @ sizes < cost * (1 - 1e-9)
            if not has_improved or len(set(new_labels[non_empty_indices])) < count:
                return cost, labels.tolist()
            labels = new_labels

    return min(run_kmeans() for _ in range(_NUM_RESTARTS))[1]
