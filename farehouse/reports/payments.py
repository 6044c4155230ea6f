"""Reports on payment types, cancellations and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.measures import pickup_month, revenue, sums, trips
from farehouse.functions.money import to_cents, total
from farehouse.operators.dimensions import PAYMENT_TYPE, TIME
from farehouse.operators.groups import global_aggregate, share_within_group
from farehouse.operators.star import Star

# Tip bands are defined as a percentage of the fare. The last band is open-ended.
TIP_BAND_WIDTH = 5
MAX_TIP_BAND = 50


def payment_mix(star: Star) -> DataFrame:
    """Aggregate monthly trips and revenue by payment type. Unknown types form a null group."""
    totals_by_id = star.fact.groupBy(pickup_month(), PAYMENT_TYPE.id).agg(
        trips(), revenue(), *sums("tip_amount")
    )
    return (
        star.label(totals_by_id, PAYMENT_TYPE)
        .groupBy("pickup_month", "payment_type")
        .agg(*sums("trips", "revenue", "tip_amount"))
        .select(
            "pickup_month",
            "payment_type",
            "trips",
            share_within_group("trips", "pickup_month").alias("trip_share"),
            "revenue",
            (F.col("revenue") / F.col("trips")).alias("mean_total"),
            (F.col("tip_amount") / F.col("trips")).alias("mean_tip"),
        )
    )


def cancellation_rates(star: Star) -> DataFrame:
    """Compute cancellations and their fares per pickup zone, compared with the citywide rate."""
    totals_by_id = star.fact.groupBy("pickup_location_id", PAYMENT_TYPE.id).agg(
        trips(), *sums("fare_amount")
    )
    is_cancelled = F.col("is_cancellation")
    zone_totals = (
        star.label(totals_by_id, PAYMENT_TYPE, how="inner")
        .groupBy("pickup_location_id")
        .agg(
            *sums("trips"),
            total(F.when(is_cancelled, F.col("trips"))).alias("cancellations"),
            total(F.when(is_cancelled, F.col("fare_amount"))).alias("cancelled_fares"),
        )
    )
    zone_rate = F.col("cancellations") / F.col("trips")
    city_rate = global_aggregate(zone_totals, F.sum("cancellations") / F.sum("trips"))
    return zone_totals.select(
        "pickup_location_id",
        "trips",
        "cancellations",
        zone_rate.alias("cancellation_rate"),
        "cancelled_fares",
        F.try_divide(zone_rate, city_rate).alias("rate_ratio"),
    )


def card_tips(star: Star) -> DataFrame:
    """Compute the hourly distribution of card tip percentages. Cash tips are not recorded."""
    fare = F.col("fare_cents")
    tip = F.col("tip_cents")
    band_index = F.expr(f"(tip_cents * 100) div (fare_cents * {TIP_BAND_WIDTH})")
    band = F.least(band_index * TIP_BAND_WIDTH, F.lit(MAX_TIP_BAND)).cast("int")
    totals_by_id = (
        star.fact.withColumn("fare_cents", to_cents("fare_amount"))
        .withColumn("tip_cents", to_cents("tip_amount"))
        .where((fare > 0) & (tip >= 0))
        .groupBy(PAYMENT_TYPE.id, TIME.id, band.alias("tip_band"))
        .agg(trips(), F.count_if(tip == 0).alias("untipped"), *sums("tip_cents"))
    )
    return (
        star.label(totals_by_id, PAYMENT_TYPE, TIME, how="inner")
        .where(F.col("payment_type") == "credit_card")
        .groupBy("pickup_hour", "tip_band")
        .agg(*sums("trips", "untipped", "tip_cents"))
        .withColumn("trip_share", share_within_group("trips", "pickup_hour"))
    )
