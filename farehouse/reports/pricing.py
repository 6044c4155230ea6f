"""Revenue and fare reports by rate code, for pricing decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.measures import pickup_month, revenue, sums, trips
from farehouse.functions.money import to_cents, total
from farehouse.operators.dimensions import PAYMENT_TYPE, RATE_CODE, ROUTE
from farehouse.operators.groups import share_within_group
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint
from farehouse.operators.quantiles import exact_quantiles, build_histogram
from farehouse.operators.star import Star

SURCHARGES = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Lower bound of each distance band, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)

# A fare is an overcharge if its route and rate code have at least MIN_ROUTE_TRIPS trips and it
# exceeds both OVERCHARGE_RATIO * median and median + OVERCHARGE_DEVIATIONS * MAD
# (median absolute deviation).
MIN_ROUTE_TRIPS = 5
OVERCHARGE_RATIO = 1.5
OVERCHARGE_DEVIATIONS = 5


def revenue_by_rate(star: Star) -> DataFrame:
    """Sum fares, tips, tolls and surcharges by rate code. Unknown rate codes form a null group."""
    agg_exprs = {
        "fares": total("fare_amount"),
        "tips": total("tip_amount"),
        "tolls": total("tolls_amount"),
        "surcharges": sum(map(total, SURCHARGES)),
        "revenue": total("total_amount"),
        "miles": total("trip_distance"),
    }
    totals_by_id = star.fact.groupBy(RATE_CODE.id).agg(
        trips(), *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    ratios = {
        "mean_fare": F.col("fares") / F.col("trips"),
        "fare_per_mile": F.try_divide("fares", "miles"),
        "revenue_share": share_within_group("revenue"),
    }
    rate_totals = (
        star.label(totals_by_id, RATE_CODE)
        .groupBy("rate_code")
        .agg(*sums("trips", *agg_exprs))
    )
    return rate_totals.withColumns(ratios).drop("miles")


def fares_by_distance(star: Star) -> DataFrame:
    """Compute the mean, exact median and per-mile fare for each rate code and distance band."""
    distance = F.col("trip_distance")
    band = F.greatest(*(F.when(distance >= start, start) for start in DISTANCE_BANDS))
    valid_trips = star.label(star.fact.where(distance > 0), RATE_CODE, how="inner")
    keys = ["rate_code", "band_from"]
    totals = ["fare_amount", "trip_distance"]
    fare_histogram = build_histogram(
        valid_trips.withColumn("band_from", band), keys, F.col("fare_amount"), totals
    )
    return exact_quantiles(fare_histogram, keys, {"median_fare": 0.5}, totals).select(
        *keys,
        F.col("size").alias("trips"),
        (F.col("fare_amount") / F.col("size")).alias("mean_fare"),
        "median_fare",
        (F.col("fare_amount") / distance).alias("fare_per_mile"),
    )


def revenue_cube(star: Star) -> DataFrame:
    """Compute totals for every combination of month, rate code and payment type.

    The cube expands each input row into eight grouping sets, so trips are pre-aggregated by zone.
    """
    totals_by_id = star.fact.groupBy(
        pickup_month(), RATE_CODE.id, PAYMENT_TYPE.id, "pickup_location_id"
    ).agg(trips(), revenue(), F.sum("tip_amount").alias("tips"))
    cube_columns = {
        "by_month": "pickup_month",
        "by_rate": "rate_code",
        "by_payment": "payment_type",
    }
    return (
        star.label(totals_by_id, RATE_CODE, PAYMENT_TYPE)
        .cube(*cube_columns.values())
        .agg(
            *(
                (F.grouping(column) == 0).alias(flag)
                for flag, column in cube_columns.items()
            ),
            *sums("trips", "revenue", "tips"),
            F.count_distinct("pickup_location_id").alias("pickup_zones"),
        )
        .select(
            *cube_columns,
            *cube_columns.values(),
            "trips",
            "revenue",
            "tips",
            "pickup_zones",
        )
    )


def find_overcharges(star: Star) -> DataFrame:
    """Find trips whose fare is a high outlier for their route and rate code."""
    keys = [*ROUTE, "rate_code"]
    fare = F.col("fare_cents")
    median = F.col("median_cents")
    mad = F.col("mad_cents")
    trip_fares = star.label(star.fact, RATE_CODE, how="inner").select(
        "trip_id", *keys, to_cents("fare_amount").alias("fare_cents")
    )
    fare_histogram = checkpoint(build_histogram(trip_fares, keys, fare))
    medians = Lookup(
        exact_quantiles(fare_histogram, keys, {"median_cents": 0.5})
        .where(F.col("size") >= MIN_ROUTE_TRIPS)
        .drop("size"),
        keys,
    )
    deviations = medians.join(fare_histogram, "inner").withColumn(
        "value", F.abs(F.col("value") - median)
    )
    route_stats = Lookup(
        exact_quantiles(deviations, [*keys, "median_cents"], {"mad_cents": 0.5}), keys
    )
    return (
        route_stats.join(trip_fares, "inner")
        .where(fare > OVERCHARGE_RATIO * median)
        .where(fare > median + OVERCHARGE_DEVIATIONS * mad)
        .select(*trip_fares.columns, F.col("size").alias("route_trips"), median, mad)
    )
