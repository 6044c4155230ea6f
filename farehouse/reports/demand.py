"""Hourly demand and traffic reports for shift planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.arrays import array_sum
from farehouse.functions.clock import hours_of_day, is_weekend
from farehouse.functions.measures import revenue, sums, trips
from farehouse.operators.dimensions import ROUTE, TIME
from farehouse.operators.groups import share_within_group
from farehouse.operators.star import Star


def peak_hours(star: Star) -> DataFrame:
    """Rank the hours of the day by trip count. Ties share a rank."""
    totals_by_id = star.fact.groupBy(TIME.id).agg(
        trips(), F.sum("passenger_count").alias("passengers"), revenue()
    )
    hourly_totals = (
        star.label(totals_by_id, TIME, how="inner")
        .groupBy("pickup_hour")
        .agg(*sums("trips", "passengers", "revenue"))
    )
    rank = F.rank().over(Window.orderBy(F.desc("trips")))
    return hourly_totals.withColumns(
        {"trip_share": share_within_group("trips"), "demand_rank": rank}
    )


def hourly_trips(star: Star, *keys: str, how: str = "inner") -> DataFrame:
    """Count trips by `keys` and `pickup_hour`. A left join keeps unknown hours as a null group."""
    counts_by_id = star.fact.groupBy(*keys, TIME.id).agg(trips())
    return (
        star.label(counts_by_id, TIME, how=how)
        .groupBy(*keys, "pickup_hour")
        .agg(*sums("trips"))
    )


def hourly_profiles(star: Star, key: str, how: str = "inner") -> DataFrame:
    """Return a zero-filled `by_hour` array of 24 hourly trip counts for each `key`."""
    hour = F.col("pickup_hour")
    counts = F.map_from_entries(
        F.collect_list(F.when(hour.isNotNull(), F.struct(hour, "trips")))
    )
    by_hour = F.transform(
        hours_of_day(), lambda h: F.coalesce(F.col("counts")[h], F.lit(0))
    )
    return (
        hourly_trips(star, key, how=how)
        .groupBy(key)
        .agg(counts.alias("counts"))
        .select(key, by_hour.alias("by_hour"))
    )


def weekday_hour_demand(star: Star) -> DataFrame:
    """Compute mean, p90 and max trips per hour of the week. Hours without trips count as 0."""
    counts = hourly_profiles(star, "pickup_date", how="left").select(
        F.dayofweek("pickup_date").alias("day_of_week"),
        F.posexplode("by_hour").alias("pickup_hour", "count"),
    )
    # Each group has one count per calendar week, so the collected list stays small.
    p90_index = F.ceil(F.count("*") * 9 / 10).cast("int")
    return counts.groupBy("day_of_week", "pickup_hour").agg(
        F.count("*").alias("days"),
        F.sum("count").alias("trips"),
        F.avg("count").alias("mean_trips"),
        F.element_at(F.sort_array(F.collect_list("count")), p90_index).alias(
            "p90_trips"
        ),
        F.max("count").alias("max_trips"),
    )


def best_shifts(star: Star, shift_hours: int = 8) -> DataFrame:
    """Find each pickup zone's peak hour and busiest shift. Shifts may wrap past midnight."""
    wrapped_counts = F.concat("by_hour", "by_hour")
    shift_totals = F.transform(
        hours_of_day(), lambda h: array_sum(F.slice(wrapped_counts, h + 1, shift_hours))
    )

    def argmax(array_col: str) -> Column:
        return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")

    return (
        hourly_profiles(star, "pickup_location_id")
        .withColumn("by_start", shift_totals)
        .select(
            "pickup_location_id",
            array_sum("by_hour").alias("trips"),
            argmax("by_hour").alias("peak_hour"),
            F.array_max("by_hour").alias("peak_trips"),
            argmax("by_start").alias("shift_start"),
            F.array_max("by_start").alias("shift_trips"),
        )
        .withColumn("shift_share", F.col("shift_trips") / F.col("trips"))
    )


def hourly_congestion(star: Star) -> DataFrame:
    """Compute hourly speed and a `delay_index` relative to each route's overall average pace."""
    valid_trips = star.fact.where(
        (F.col("trip_distance") > 0) & (F.col("trip_duration_minutes") > 0)
    )
    totals_by_id = valid_trips.groupBy(
        *ROUTE, is_weekend("pickup_date").alias("is_weekend"), TIME.id
    ).agg(
        trips(),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    route_window = Window.partitionBy(*ROUTE)
    baseline_pace = F.sum("minutes").over(route_window) / F.sum("miles").over(
        route_window
    )
    return (
        star.label(totals_by_id, TIME, how="inner")
        .withColumn("usual_minutes", F.col("miles") * baseline_pace)
        .groupBy("is_weekend", "pickup_hour")
        .agg(
            *sums("trips"),
            (60 * F.sum("miles") / F.sum("minutes")).alias("mph"),
            (F.sum("minutes") / F.sum("usual_minutes")).alias("delay_index"),
        )
    )
