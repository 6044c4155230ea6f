"""Pickup and dropoff location reports: popular zones, airports and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.measures import pickup_month, revenue, sums, trips
from farehouse.functions.money import to_cents, total
from farehouse.operators.dimensions import ROUTE, TIME
from farehouse.operators.groups import top_n_per_group, share_within_group
from farehouse.operators.quantiles import exact_quantiles, build_histogram
from farehouse.operators.star import Star


def popular_zones(star: Star, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` pickup and dropoff zones by trips, with their airport flag."""
    location_by_trip_end = F.create_map(
        F.lit("pickup"), "pickup_location_id", F.lit("dropoff"), "dropoff_location_id"
    )
    keys = ["pickup_month", "trip_end"]
    zones_df = (
        star.fact.select(
            pickup_month(),
            "total_amount",
            F.explode(location_by_trip_end).alias("trip_end", "location_id"),
        )
        .groupBy(*keys, "location_id")
        .agg(trips(), revenue())
        .withColumn("trip_share", share_within_group("trips", *keys))
    )
    return (
        top_n_per_group(zones_df, keys, [F.desc("trips"), F.asc("location_id")], top_n)
        .join(star.zones, "location_id", "left")
        .select(
            *keys,
            "position",
            "location_id",
            "trips",
            "trip_share",
            "revenue",
            "is_airport",
        )
    )


def airport_trips(star: Star) -> DataFrame:
    """Return monthly trip share and revenue by airport trip type: from, to, between or none."""
    routes_df = star.fact.groupBy(pickup_month(), *ROUTE).agg(
        trips(),
        revenue(),
        *sums("airport_fee", "trip_distance", "trip_duration_minutes"),
    )
    from_airport = F.col("pickup_is_airport")
    to_airport = F.col("dropoff_is_airport")
    trip_kind = (
        F.when(from_airport & to_airport, "between")
        .when(from_airport, "from")
        .when(to_airport, "to")
        .otherwise("none")
    )
    totals_df = (
        star.flag_airports(routes_df, "pickup", "dropoff")
        .groupBy("pickup_month", trip_kind.alias("trip_kind"))
        .agg(
            *sums("trips", "revenue", "trip_distance", "trip_duration_minutes"),
            total("airport_fee").alias("airport_fees"),
        )
    )
    return totals_df.select(
        "pickup_month",
        "trip_kind",
        "trips",
        share_within_group("trips", "pickup_month").alias("trip_share"),
        "revenue",
        "airport_fees",
        (F.col("trip_distance") / F.col("trips")).alias("mean_distance"),
        (F.col("trip_duration_minutes") / F.col("trips")).alias("mean_minutes"),
    )


def route_matrix(star: Star) -> DataFrame:
    """Return origin-destination statistics for each route.

    Includes trip counts in each direction, mean distance, and exact fare and duration quantiles.
    """
    keys = [*ROUTE, "measure"]
    sum_columns = ["trip_distance"]
    unpivoted_df = star.fact.unpivot(
        [*ROUTE, *sum_columns],
        ["fare_amount", "trip_duration_minutes"],
        "measure",
        "value",
    )
    histogram_df = build_histogram(unpivoted_df, keys, F.col("value"), sum_columns)
    quantiles_df = exact_quantiles(
        histogram_df, keys, {"median": 0.5, "p90": 0.9}, sum_columns
    )

    def get_quantile(measure: str, quantile: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(quantile)))

    routes_df = quantiles_df.groupBy(*ROUTE).agg(
        F.max("size").alias("trips"),
        F.max(F.col("trip_distance") / F.col("size")).alias("mean_distance"),
        get_quantile("fare_amount", "median").alias("median_fare"),
        get_quantile("trip_duration_minutes", "median").alias("median_minutes"),
        get_quantile("trip_duration_minutes", "p90").alias("p90_minutes"),
    )
    pickup, dropoff = map(F.col, ROUTE)
    pair_total = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    reverse_trips = F.when(pickup == dropoff, F.col("trips")).otherwise(
        pair_total - F.col("trips")
    )
    return routes_df.select(
        *ROUTE,
        "trips",
        reverse_trips.alias("reverse_trips"),
        "mean_distance",
        "median_fare",
        "median_minutes",
        "p90_minutes",
    )


def top_destinations(star: Star, top_n: int = 3, period_hours: int = 6) -> DataFrame:
    """Return the `top_n` destinations per pickup zone and time-of-day bucket.

    Trips that start and end in the same zone are excluded.
    """
    interzone_df = star.fact.where(
        F.col("pickup_location_id") != F.col("dropoff_location_id")
    )
    hour = F.col("pickup_hour")
    keys = ["pickup_location_id", "period_start"]
    routes_df = (
        star.label(
            interzone_df.groupBy(*ROUTE, TIME.id).agg(trips()), TIME, how="inner"
        )
        .groupBy(*ROUTE, (hour - hour % period_hours).alias("period_start"))
        .agg(*sums("trips"))
        .withColumn("trip_share", share_within_group("trips", *keys))
    )
    return top_n_per_group(
        routes_df, keys, [F.desc("trips"), F.asc("dropoff_location_id")], top_n
    ).select(*keys, "position", "dropoff_location_id", "trips", "trip_share")


def revenue_concentration(star: Star) -> DataFrame:
    """Rank pickup zones by descending revenue, flagging those needed to reach 80% of it as core."""
    revenue_cents = F.col("revenue_cents")
    zones_df = (
        star.fact.groupBy("pickup_location_id")
        .agg(F.sum(to_cents("total_amount")).alias("revenue_cents"))
        .where(revenue_cents > 0)
    )
    # An unpartitioned window is safe here: there is one row per zone, regardless of trip volume.
    rank_window = Window.orderBy(F.desc(revenue_cents), "pickup_location_id")
    cumulative_cents = F.sum(revenue_cents).over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cents = F.sum(revenue_cents).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return zones_df.withColumns(
        {
            "position": F.row_number().over(rank_window),
            "revenue_share": revenue_cents / total_cents,
            "cumulative_share": cumulative_cents / total_cents,
            "is_core": (cumulative_cents - revenue_cents) * 5 < total_cents * 4,
        }
    )
