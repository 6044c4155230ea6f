"""Named report queries. Each takes a SparkSession and a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.reports import (
    demand,
    fleet,
    network,
    payments,
    pricing,
    sketches,
    trends,
    zones,
)
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.snapshot import read_star, read_table


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by trip count."""
    return demand.peak_hours(read_star(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, p90 and max trips for each hour of the week."""
    return demand.weekday_hour_demand(read_star(spark, data_dir))


def zone_best_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pickup zone's peak hour and busiest eight-hour shift."""
    return demand.best_shifts(read_star(spark, data_dir))


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic speed and a route-adjusted delay index for weekdays and weekends."""
    return demand.hourly_congestion(read_star(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active trip count and peak concurrency for each clock hour."""
    return fleet.trips_in_progress(read_table(spark, data_dir, "silver_trips"))


def zone_vehicle_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cabs each zone needs at the start of each day."""
    return fleet.vehicle_need(read_table(spark, data_dir, "silver_trips"))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, quarter and year, with a grand total."""
    return trends.seasonal_trends(read_star(spark, data_dir))


def weekday_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by day of the week for each quarter."""
    return trends.weekday_trends(read_star(spark, data_dir))


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series with 7- and 28-day moving averages and YTD revenue."""
    return trends.daily_series(read_star(spark, data_dir))


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year demand growth for each zone."""
    return trends.zone_monthly_growth(read_star(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with unusually high or low trip counts for their day of the week."""
    return trends.find_demand_anomalies(read_star(spark, data_dir))


def popular_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones and dropoff zones for each month."""
    return zones.popular_zones(read_star(spark, data_dir))


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share and revenue of trips from, to and between airport zones."""
    return zones.airport_trips(read_star(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix with volumes, typical fares and travel times."""
    return zones.route_matrix(read_star(spark, data_dir))


def zone_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top three destinations for each quarter of the day."""
    return zones.top_destinations(read_star(spark, data_dir))


def zone_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue and flag the top zones that account for 80% of it."""
    return zones.revenue_concentration(read_star(spark, data_dir))


def revenue_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tips, tolls and surcharges by rate code."""
    return pricing.revenue_by_rate(read_star(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare statistics by rate code and distance band."""
    return pricing.fares_by_distance(read_star(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of month, rate code and payment type."""
    return pricing.revenue_cube(read_star(spark, data_dir))


def route_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route and rate code."""
    return pricing.find_overcharges(read_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue by payment type."""
    return payments.payment_mix(read_star(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations and lost fares per pickup zone, compared with the citywide rate."""
    return payments.cancellation_rates(read_star(spark, data_dir))


def card_tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of card tips as a percentage of the fare."""
    return payments.card_tips(read_star(spark, data_dir))


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of fare, distance and duration per pickup zone."""
    return sketches.zone_quantiles(read_star(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, month and year from stored daily sketches."""
    sketch_table = sketches.store_route_sketches(
        Lakehouse.scratch(spark), read_star(spark, data_dir)
    )
    return sketches.estimate_distinct_routes(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.2% of all trips."""
    return sketches.find_heavy_hitter_routes(read_star(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly PageRank, with edges weighted by trip count."""
    return network.zone_pagerank(read_star(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between zones, including pairs with no direct trips."""
    return network.travel_times(read_star(spark, data_dir))


def zone_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service districts by the trip volume between them."""
    return network.districts(read_star(spark, data_dir))
