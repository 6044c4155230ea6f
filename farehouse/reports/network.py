"""Graph reports with zones as nodes and trips as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.measures import pickup_month
from farehouse.functions.money import nearest_whole
from farehouse.operators.graphs import pagerank, shortest_paths, find_tree_roots
from farehouse.operators.lineage import checkpoint
from farehouse.operators.quantiles import exact_quantiles, build_histogram
from farehouse.operators.star import Star

# Minimum number of trips on an edge for its travel time to be considered reliable.
MIN_EDGE_TRIPS = 3

_EDGE_KEY = ["source", "target"]


def _trip_edges(star: Star) -> DataFrame:
    return star.fact.withColumnsRenamed(
        {"pickup_location_id": "source", "dropoff_location_id": "target"}
    )


def zone_pagerank(star: Star) -> DataFrame:
    """Compute each zone's monthly PageRank, with edges weighted by trip count."""
    edges = (
        _trip_edges(star)
        .groupBy(pickup_month(), *_EDGE_KEY)
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges, "pickup_month").withColumnsRenamed(
        {"node": "location_id", "out_weight": "departures", "in_weight": "arrivals"}
    )


def travel_times(star: Star) -> DataFrame:
    """Compute shortest paths between zones, using median trip duration as the edge cost."""
    seconds = nearest_whole(F.col("trip_duration_minutes") * 60)
    valid_trips = _trip_edges(star).where(
        (F.col("source") != F.col("target")) & (seconds > 0)
    )
    edges = (
        exact_quantiles(
            build_histogram(valid_trips, _EDGE_KEY, seconds),
            _EDGE_KEY,
            {"cost": 0.5},
            interpolate=False,
        )
        .where(F.col("size") >= MIN_EDGE_TRIPS)
        .drop("size")
    )
    return shortest_paths(edges).withColumnsRenamed(
        {
            "source": "from_location_id",
            "target": "to_location_id",
            "cost": "best_seconds",
            "edges": "links",
            "direct_cost": "direct_seconds",
        }
    )


def districts(star: Star) -> DataFrame:
    """Cluster zones into service districts by linking each to its top partner by two-way trips."""
    source, target = F.col("source"), F.col("target")
    bidirectional_edges = F.array(
        F.struct(source, target),
        F.struct(target.alias("source"), source.alias("target")),
    )
    ranked_edges = (
        _trip_edges(star)
        .select(F.inline(bidirectional_edges))
        .groupBy(*_EDGE_KEY)
        .agg((-F.count("*")).alias("rank"))
    )
    top_partner = F.min(F.when(source != target, F.struct("rank", "target")))["target"]
    partners = checkpoint(
        ranked_edges.groupBy("source").agg(top_partner.alias("partner_id"))
    )

    roots = find_tree_roots(
        partners.select(source, F.coalesce("partner_id", source).alias("target"))
    )
    components = roots.groupBy("root").agg(
        F.min(source).alias("district_id"), F.count("*").alias("district_zones")
    )
    return (
        partners.join(roots, "source")
        .join(components, "root")
        .select(
            source.alias("location_id"), "partner_id", "district_id", "district_zones"
        )
    )
