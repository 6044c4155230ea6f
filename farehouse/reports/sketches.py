"""Sketches and other full-history aggregates whose size does not grow with the trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from farehouse import schemas
from farehouse.functions.measures import sums, trips
from farehouse.operators.dimensions import ROUTE
from farehouse.operators.groups import global_aggregate
from farehouse.operators.star import Star
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable

MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY per zone.
QUANTILE_ACCURACY = 1000

# A route sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8 percent.
SKETCH_BITS = 14

ROUTE_SKETCHES = schemas.schema(
    pickup_date=schemas.DATE,
    trips=schemas.BIGINT,
    routes=BinaryType(),
    year=schemas.INT,
)


def zone_quantiles(star: Star) -> DataFrame:
    """Return the approximate p50, p90 and p99 of fare, distance and duration per pickup zone."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.percentile_approx(
                measure, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        for measure in MEASURES
    ]
    quantile_columns = [
        F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        star.fact.groupBy("pickup_location_id")
        .agg(trips(), F.array(*summaries).alias("summaries"))
        .select("pickup_location_id", "trips", F.inline("summaries"))
        .select("pickup_location_id", "measure", "trips", *quantile_columns)
    )


def store_route_sketches(lake: Lakehouse, star: Star) -> ParquetTable:
    """Upsert a HyperLogLog route sketch for each date in `star`, leaving other dates unchanged.

    After a load, pass `star.between(...)` to recompute only the dates that changed.
    """
    table = lake.table("gold", "route_sketches", ROUTE_SKETCHES, "year")
    sketches_df = (
        star.fact.groupBy("pickup_date")
        .agg(trips(), F.hll_sketch_agg(F.xxhash64(*ROUTE), SKETCH_BITS).alias("routes"))
        .withColumn("year", F.year("pickup_date"))
    )
    unchanged_df = table.read_for_update().join(sketches_df, "pickup_date", "left_anti")
    table.replace(sketches_df.unionByName(unchanged_df))
    return table


def estimate_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, month and year by merging the daily sketches."""
    period_starts = {
        "day": F.col("pickup_date"),
        "month": F.trunc("pickup_date", "month"),
        "year": F.trunc("pickup_date", "year"),
    }
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(["trips", "routes"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            *sums("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        )
    )


def find_heavy_hitter_routes(star: Star, share_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least `1 / share_denominator` of all trips.

    The counts are exact. Partial aggregation keeps one counter per route in each task, which for
    a city's number of zones is no more state than a sketch would need.
    """
    routes_df = star.fact.groupBy(*ROUTE).agg(F.count("*").alias("trips_estimate"))
    routes_df = routes_df.withColumn(
        "all_trips", global_aggregate(routes_df, F.sum("trips_estimate"))
    )
    return routes_df.where(
        F.col("trips_estimate") * share_denominator >= F.col("all_trips")
    )
