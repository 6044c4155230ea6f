"""Detect month-over-month distribution drift that row-level plausibility checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.measures import pickup_month, trips
from farehouse.functions.money import total
from farehouse.operators import cleaning
from farehouse.operators.dimensions import ROUTE
from farehouse.operators.groups import share_within_group

# Inclusive lower bounds of the buckets for miles, minutes and amounts.
BUCKET_LOWER_BOUNDS = (0, 1, 2, 5, 10, 20, 50, 100)

# Together these cover all silver columns; timestamps are represented by pickup hour and duration.
CONTINUOUS_COLUMNS = (
    "trip_distance",
    "trip_duration_minutes",
    *schemas.AMOUNTS.names,
    "cbd_congestion_fee",
)
DISCRETE_COLUMNS = (
    "passenger_count",
    "rate_code",
    "payment_type",
    "pickup_hour",
    *ROUTE,
)


def _bucketize(column_name: str) -> Column:
    return F.greatest(
        *(F.when(F.col(column_name) >= bound, bound) for bound in BUCKET_LOWER_BOUNDS)
    )


def compute_monthly_drift(bronze_df: DataFrame) -> DataFrame:
    """Compute each column's month-over-month distribution drift across candidate trips.

    `shifted_share` is the total variation distance, the share of trips whose value would have to
    change to match the previous month: 0 for identical distributions, 1 for no overlap. `top_value`
    is the value or bucket whose share changed most, by `top_change`; null represents missing values
    and negative amounts. This detects unit changes and renumbered codes, which are not visible in
    individual trips.
    """
    exprs = {name: _bucketize(name) for name in CONTINUOUS_COLUMNS} | {
        name: F.col(name) for name in DISCRETE_COLUMNS
    }
    counts_df = (
        cleaning.candidates(cleaning.standardize(bronze_df))
        .select(
            pickup_month(),
            *(exprs[name].try_cast("bigint").alias(name) for name in exprs),
        )
        .unpivot("pickup_month", list(exprs), "column_name", "value")
        .groupBy("pickup_month", "column_name", "value")
        .agg(trips())
    )
    keys = ["pickup_month", "column_name"]
    month_offset = F.col("months_later")
    changes_df = (
        counts_df.withColumn("months_later", F.explode(F.lit([0, 1])))
        .withColumn("pickup_month", F.add_months("pickup_month", month_offset))
        .groupBy(*keys, "value")
        .agg(
            total(F.when(month_offset == 0, F.col("trips"))).alias("now"),
            total(F.when(month_offset == 1, F.col("trips"))).alias("before"),
        )
        .withColumn(
            "change",
            share_within_group("now", *keys) - share_within_group("before", *keys),
        )
        .where(F.col("change").isNotNull())
    )
    largest_change = F.max(F.struct(F.abs("change"), "value", "change"))
    return changes_df.groupBy(*keys).agg(
        F.sum("now").alias("trips"),
        F.sum("before").alias("trips_before"),
        (F.sum(F.abs("change")) / 2).alias("shifted_share"),
        largest_change["value"].alias("top_value"),
        largest_change["change"].alias("top_change"),
    )
