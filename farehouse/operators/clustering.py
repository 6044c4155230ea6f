"""k-means that runs to convergence and produces no empty clusters.

MLlib's version guarantees neither, and fails when it samples fewer than k distinct initial centroids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arrays import constant_array, squared_distance
from farehouse.operators.lineage import checkpoint_with_metrics

# Number of random initializations run in parallel, and the maximum sample size they use.
N_INIT_RUNS = 16
INIT_SAMPLE_SIZE = 20_000

# Centroid shifts below this tolerance are treated as floating-point noise.
CONVERGENCE_TOLERANCE = 1e-12

Centroids = Sequence[Sequence[float]]


def k_means(df: DataFrame, key_col: str, num_clusters: int) -> DataFrame:
    """Cluster `df` by its `point` array, with at most as many clusters as distinct points.

    Adds `cluster_id` (the cluster's smallest `key_col`) and the `squared_distance` to the centroid.
    Regardless of input size, the best of several initializations on a sample is refined on all points.
    """
    df, metrics = checkpoint_with_metrics(df, points=F.count("*"))
    centroids, cluster_ids = [], []
    if metrics["points"]:
        centroids, cluster_ids = _run_lloyd(
            df, key_col, _init_centroids(df, key_col, num_clusters), num_clusters
        )
    cluster_id = F.element_at(constant_array(cluster_ids, "bigint"), F.col("cluster"))
    return (
        _assign_clusters(df, centroids)
        .withColumn("cluster_id", cluster_id)
        .drop("cluster")
    )


def _init_centroids(df: DataFrame, key_col: str, num_clusters: int) -> Centroids:
    """Return the lowest-cost centroids from several seeded k-means++ runs."""

    def fit_sample(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(sample_pdf.sort_values(key_col)["point"])
        rng = np.random.default_rng(sample_pdf["seed"].iloc[0])

        def sq_distances(centroids: list[np.ndarray]) -> np.ndarray:
            return np.stack(
                [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
            )

        centroids = [rng.choice(points)]
        while (
            len(centroids) < num_clusters
            and (min_distances := sq_distances(centroids).min(axis=0)).any()
        ):
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        cost = np.inf
        while (new_cost := sq_distances(centroids).min(axis=0).sum()) < cost:
            cost, labels = new_cost, sq_distances(centroids).argmin(axis=0)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        return pd.DataFrame({"cost": [cost], "centres": [np.stack(centroids).tolist()]})

    sample_df = (
        df.select(key_col, "point").orderBy(F.xxhash64(key_col)).limit(INIT_SAMPLE_SIZE)
    )
    runs_df = sample_df.withColumn(
        "seed", F.explode(F.sequence(F.lit(1), F.lit(N_INIT_RUNS)))
    )
    runs_df = runs_df.repartition(N_INIT_RUNS, "seed")
    results_df = runs_df.groupBy("seed").applyInPandas(
        fit_sample, "cost double, centres array<array<double>>"
    )
    return min(results_df.collect()).centres


def _assign_clusters(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's 1-based index as `cluster`, and the `squared_distance` to it."""

    def distance_to(centroid: Column) -> Column:
        return squared_distance(F.col("point"), centroid)

    distances = F.transform(constant_array(centroids, "array<double>"), distance_to)
    min_distance = F.array_min("distances")
    return (
        df.withColumn("distances", distances)
        .withColumn("cluster", F.array_position("distances", min_distance).cast("int"))
        .withColumn("squared_distance", min_distance)
        .drop("distances")
    )


def _run_lloyd(
    df: DataFrame, key_col: str, centroids: Centroids, num_clusters: int
) -> tuple[Centroids, list[int]]:
    """Run Lloyd's algorithm, one aggregation per step; return the centroids and their smallest keys.

    If it converges with too few clusters, the point farthest from its centroid seeds a new one.
    """
    mean_point = F.array(
        *(F.avg(F.col("point")[dim]) for dim in range(len(centroids[0])))
    )
    while True:
        by_cluster = _assign_clusters(df, centroids).groupBy("cluster")
        cluster_stats = by_cluster.agg(
            mean_point.alias("centre"),
            F.min(key_col).alias("name"),
            (F.min("point") != F.max("point")).alias("is_mixed"),
            F.max(F.struct("squared_distance", "point")).alias("worst"),
        ).collect()
        cluster_stats.sort(key=lambda row: row.cluster)
        previous_centroids = [centroids[row.cluster - 1] for row in cluster_stats]
        centroids = [row.centre for row in cluster_stats]
        if (
            np.abs(np.subtract(centroids, previous_centroids)).max()
            >= CONVERGENCE_TOLERANCE
        ):
            continue
        split_candidates = [row.worst for row in cluster_stats if row.is_mixed]
        if len(cluster_stats) == num_clusters or not split_candidates:
            return centroids, [row.name for row in cluster_stats]
        centroids.append(max(split_candidates).point)
