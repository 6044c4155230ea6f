"""Audits of raw meter records, to be run before or alongside a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.casts import finite
from farehouse.functions.clock import partition_month_start, month_start
from farehouse.functions.money import total, to_valid_cents
from farehouse.months import VALID, classify_requests
from farehouse.operators.bloom import bloom_prefilter
from farehouse.operators.cleaning import PARTITION_COLUMNS, rename_columns
from farehouse.operators.groups import share_within_group
from farehouse.operators.multisets import split_duplicate_candidates
from farehouse.operators.rides import RIDE_KEY, TIME_AND_ZONE_COLUMNS

# The charges that should sum to `total_amount`.
CHARGE_COLUMNS = [
    name
    for name in (*schemas.AMOUNTS.names, "cbd_congestion_fee")
    if name != "total_amount"
]


def preview_run_requests(requests_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return each run request's status, bronze input row count, and whether it is a duplicate."""
    requests_df = classify_requests(requests_df)
    is_valid = F.col("status") == VALID
    row_counts_df = (
        bronze_df.groupBy(*PARTITION_COLUMNS).count().toDF("year", "month", "size")
    )
    months_df = (
        requests_df.where(is_valid)
        .groupBy("year", "month")
        .agg(F.min(F.struct("requested_at", "run_id"))["run_id"].alias("first_run_id"))
        .join(row_counts_df, ["year", "month"], "left")
    )
    return requests_df.join(months_df, ["year", "month"], "left").select(
        "run_id",
        "year",
        "month",
        "status",
        F.when(is_valid, F.coalesce("size", F.lit(0))).alias("bronze_rows"),
        (is_valid & (F.col("run_id") != F.col("first_run_id"))).alias("is_repeat"),
    )


def audit_month_partitions(bronze_df: DataFrame) -> DataFrame:
    """Count records by partition and pickup month. Monthly loads drop all but `in_place` ones."""
    partition_month = partition_month_start(*map(F.col, PARTITION_COLUMNS))
    pickup_month = F.col("pickup_month")
    placement = (
        F.when(partition_month.isNull(), "bad_partition")
        .when(pickup_month.isNull(), "no_pickup")
        .when(pickup_month < partition_month, "late")
        .when(pickup_month > partition_month, "early")
        .otherwise("in_place")
    )
    return (
        rename_columns(bronze_df)
        .groupBy(
            *PARTITION_COLUMNS, month_start("pickup_datetime").alias("pickup_month")
        )
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "placement": placement,
                "share": share_within_group("records", *PARTITION_COLUMNS),
            }
        )
        .select(*PARTITION_COLUMNS, "pickup_month", "placement", "records", "share")
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Compute counts, range, mean and exact distinct count for each double column per partition.

    All metrics derive from a count per distinct value, which reduces the data before the shuffle.
    """
    double_columns = [
        field.name for field in bronze_df.schema if field.dataType == schemas.DOUBLE
    ]
    value_counts_df = (
        bronze_df.unpivot(PARTITION_COLUMNS, double_columns, "column_name", "value")
        .groupBy(*PARTITION_COLUMNS, "column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    finite_value = finite(value)
    return value_counts_df.groupBy(*PARTITION_COLUMNS, "column_name").agg(
        total(count).alias("records"),
        total(F.when(value.isNull(), count)).alias("null_values"),
        total(F.when(value.isNotNull() & finite_value.isNull(), count)).alias(
            "non_finite"
        ),
        total(F.when(finite_value < 0, count)).alias("negatives"),
        F.count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * count) / F.sum(F.when(finite_value.isNotNull(), count))
        ).alias("mean_value"),
    )


def find_resent_trips(bronze_df: DataFrame) -> DataFrame:
    """Return rides reported more than once, with their record, version and partition counts."""
    records_df = rename_columns(bronze_df).dropna(subset=TIME_AND_ZONE_COLUMNS)
    non_key_columns = [
        name
        for name in records_df.columns
        if name not in (*RIDE_KEY, *PARTITION_COLUMNS)
    ]
    amount = finite(F.col("total_amount"))
    _, duplicate_candidates_df = split_duplicate_candidates(records_df, RIDE_KEY)
    return (
        duplicate_candidates_df.groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct(*non_key_columns)).alias("versions"),
            F.count_distinct(*PARTITION_COLUMNS).alias("partition_count"),
            F.min(amount).alias("min_total"),
            F.max(amount).alias("max_total"),
        )
        .where(F.col("records") > 1)
    )


def match_reversals(bronze_df: DataFrame) -> DataFrame:
    """Summarize reversals (negative totals) with and without a matching charge, per date.

    Records with the same ride key and amount are interchangeable, so the match count is the smaller
    of the charge and reversal counts, with no self-join. A Bloom filter built from the few
    reversals drops most unrelated charges before the shuffle.
    """
    cents = F.col("cents")
    records_df = (
        rename_columns(bronze_df)
        .dropna(subset=TIME_AND_ZONE_COLUMNS)
        .withColumn("cents", to_valid_cents("total_amount"))
        .where(cents != 0)
        .withColumn("size", F.abs(cents))
    )
    counts_df = (
        bloom_prefilter(
            records_df, records_df.where(F.col("total_amount") < 0), [*RIDE_KEY, "size"]
        )
        .groupBy(*RIDE_KEY, "size")
        .agg(
            F.count_if(cents > 0).alias("charges"),
            F.count_if(cents < 0).alias("reversals"),
        )
        .where(F.col("reversals") > 0)
    )
    match_count = F.least("charges", "reversals")
    return counts_df.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum("reversals").alias("reversals"),
        F.sum(match_count).alias("matched"),
        F.sum(match_count * F.col("size")).alias("matched_cents"),
        F.sum((F.col("reversals") - match_count) * F.col("size")).alias(
            "unmatched_cents"
        ),
    )


def audit_fare_totals(bronze_df: DataFrame) -> DataFrame:
    """Reconcile total amounts against the sum of their charges, per partition and vendor."""
    expected_cents = sum(
        F.coalesce(to_valid_cents(name), F.lit(0)) for name in CHARGE_COLUMNS
    )
    gap = F.col("gap")
    return (
        rename_columns(bronze_df)
        .where(to_valid_cents("total_amount").isNotNull())
        .withColumn("gap", to_valid_cents("total_amount") - expected_cents)
        .groupBy(*PARTITION_COLUMNS, "vendor_id")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(gap == 0).alias("balanced"),
            F.count_if(gap > 0).alias("too_high"),
            F.count_if(gap < 0).alias("too_low"),
            F.sum(gap).alias("net_gap_cents"),
            F.sum(F.abs(gap)).alias("gross_gap_cents"),
        )
    )
