"""Clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arrays import array_sum
from farehouse.operators.clustering import k_means
from farehouse.operators.star import Star
from farehouse.reports.demand import hourly_profiles

# Below this many trips a zone's profile is mostly noise.
MIN_TRIPS = 20


def cluster_zones(star: Star, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by their 24 hourly shares to separate office, residential and nightlife areas."""
    profiles = (
        hourly_profiles(star, "pickup_location_id")
        .withColumn("trips", array_sum("by_hour"))
        .where(F.col("trips") >= MIN_TRIPS)
        .withColumn(
            "point", F.transform("by_hour", lambda count: count / F.col("trips"))
        )
        .drop("by_hour")
    )
    return k_means(profiles, "pickup_location_id", num_clusters).select(
        "pickup_location_id", "trips", "cluster_id", "squared_distance"
    )
