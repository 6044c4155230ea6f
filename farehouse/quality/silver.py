"""Audit which rows the silver job keeps or rejects and why, using its own checks and rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.checks import fails
from farehouse.functions.clock import partition_month_start, month_start
from farehouse.functions.money import to_decimal_cents, total
from farehouse.operators import cleaning
from farehouse.operators.cleaning import PARTITION_COLUMNS, STAGES, ZONE_MONTH_KEY
from farehouse.operators.dimensions import ROUTE
from farehouse.operators.outliers import compute_converged_bounds


def count_rows_by_stage(bronze_df: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage of the silver job, per partition."""
    trips_df = cleaning.standardize(bronze_df)
    zone_stats = cleaning.zone_statistics(trips_df)
    stage_counts_df = zone_stats.rows.groupBy(*PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in STAGES)
    )
    valid_df = cleaning.filter_valid_trips(trips_df, zone_stats)
    valid_counts_df = valid_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("kept")
    )
    return stage_counts_df.join(valid_counts_df, PARTITION_COLUMNS, "left").fillna(
        {"kept": 0}
    )


def evaluate_rules(bronze_df: DataFrame) -> DataFrame:
    """Return each candidate trip with its zone's fare stddev and bound and `fails_<rule>` flags."""
    trips_df = cleaning.standardize(bronze_df)
    stat_columns = ["fare_stddev", "fare_upper_bound"]
    candidates_df = cleaning.zone_statistics(trips_df).join(
        cleaning.candidates(trips_df), columns=stat_columns
    )
    failure_flags = [
        fails(rule).alias(f"fails_{name}")
        for name, rule in cleaning.plausibility_rules().items()
    ]
    trip_columns = ["pickup_datetime", "dropoff_datetime", *ROUTE, "fare_amount"]
    return candidates_df.select(
        *PARTITION_COLUMNS, *trip_columns, *stat_columns, *failure_flags
    )


def count_rejects_by_rule(bronze_df: DataFrame) -> DataFrame:
    """Count, per month, the candidate trips that fail each rule and those that fail only it."""
    failure_flags = {
        name: F.col(f"fails_{name}") for name in cleaning.plausibility_rules()
    }
    failure_count = sum(flag.cast("int") for flag in failure_flags.values())
    results_df = evaluate_rules(bronze_df).withColumn("failures", failure_count)

    def count_failures(rule_name: str) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count("*").alias("candidates"),
            F.count_if(failure_flags[rule_name]).alias("failed"),
            F.count_if(failure_flags[rule_name] & (F.col("failures") == 1)).alias(
                "failed_alone"
            ),
        )

    counts_df = results_df.groupBy(*PARTITION_COLUMNS).agg(
        F.array(*map(count_failures, failure_flags)).alias("tallies")
    )
    return counts_df.select(*PARTITION_COLUMNS, F.inline("tallies"))


def build_revenue_bridge(bronze_df: DataFrame) -> DataFrame:
    """Aggregate record counts and revenue by partition and outcome: `kept` or the rejection reason.

    A partition's rows sum to its bronze totals, so finance can reconcile silver with the meter
    records. `cents` is exact, and `revenue` is summed the same way as silver's revenue.
    """
    return (
        cleaning.with_rejection_reasons(cleaning.standardize(bronze_df))
        .groupBy(
            *PARTITION_COLUMNS, F.coalesce("reason", F.lit("kept")).alias("outcome")
        )
        .agg(
            F.count("*").alias("records"),
            total(to_decimal_cents("total_amount")).alias("cents"),
            total("total_amount").alias("revenue"),
        )
    )


def compute_fare_bounds(bronze_df: DataFrame) -> DataFrame:
    """Compute fare statistics, the upper bound and the outlier count per zone and month."""
    trips_df = cleaning.standardize(bronze_df)
    zone_stats = cleaning.zone_statistics(trips_df)
    outlier_counts_df = (
        cleaning.with_fare_bounds(cleaning.candidates(trips_df), zone_stats)
        .where(F.col("fare_amount") > F.col("fare_upper_bound"))
        .groupBy(*ZONE_MONTH_KEY)
        .agg(F.count("*").alias("outliers"))
    )
    return (
        zone_stats.rows.where(F.col("in_month") > 0)
        .join(outlier_counts_df, ZONE_MONTH_KEY, "left")
        .select(
            partition_month_start(*map(F.col, PARTITION_COLUMNS)).alias("pickup_month"),
            "pickup_location_id",
            F.col("in_month").alias("candidates"),
            "fares",
            "fare_mean",
            "fare_stddev",
            "fare_upper_bound",
            F.coalesce("outliers", F.lit(0)).alias("outliers"),
        )
    )


def compute_converged_fare_bounds(bronze_df: DataFrame) -> DataFrame:
    """Iterate the fare bound to convergence, since one extreme fare can mask smaller outliers."""
    keys = ["pickup_month", "pickup_location_id"]
    trips_df = cleaning.candidates(cleaning.standardize(bronze_df))
    bounds_df = compute_converged_bounds(
        trips_df.withColumn("pickup_month", month_start("pickup_datetime")),
        keys,
        "fare_amount",
    )
    return bounds_df.withColumnsRenamed({"values": "fares", "passes": "rounds"})


def summarize_silver_coverage(silver_df: DataFrame) -> DataFrame:
    """Summarize the trip count, date coverage and revenue for each month in silver."""
    pickup_date = F.col("pickup_date")
    daily_df = silver_df.groupBy(pickup_date).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("sum")
    )
    return daily_df.groupBy(month_start(pickup_date).alias("pickup_month")).agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("days"),
        (F.dayofmonth(F.last_day(F.max(pickup_date))) - F.count("*")).alias(
            "missing_days"
        ),
        F.min(pickup_date).alias("first_date"),
        F.max(pickup_date).alias("last_date"),
        F.sum("sum").alias("revenue"),
    )


def audit_airport_flags(silver_df: DataFrame) -> DataFrame:
    """Count each zone's pickups and dropoffs with an airport fee and report the resulting flags.

    A single trip with a fee flags both its pickup and dropoff zones, so use `fee_share` to
    distinguish airports from zones that are only destinations of airport trips.
    """
    has_fee = F.col("airport_fee") > 0
    is_pickup = F.col("end") == "pickup_location_id"
    fee_pickups = F.count_if(has_fee & is_pickup)
    fee_dropoffs = F.count_if(has_fee & ~is_pickup)
    return (
        silver_df.unpivot("airport_fee", ROUTE, "end", "location_id")
        .groupBy("location_id")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            fee_pickups.alias("fee_pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
            fee_dropoffs.alias("fee_dropoffs"),
            (fee_pickups > 0).alias("flagged_by_pickup"),
            (fee_dropoffs > 0).alias("flagged_by_dropoff"),
            ((fee_pickups + fee_dropoffs) / F.count("*")).alias("fee_share"),
        )
    )
