"""Bronze-to-silver transformations that cast, validate, enrich and decode raw meter records.

Every step can process multiple months at once. The bronze partition columns are carried through
because a trip's partition determines its month, and fare bounds are computed per month.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions import clock
from farehouse.functions.casts import convert
from farehouse.functions.checks import first_failure, passes_all
from farehouse.functions.codes import PAYMENT_CODES, PAYMENT_TYPES, RATE_CODES, decode
from farehouse.functions.names import canonical_name
from farehouse.operators.joins import Lookup
from farehouse.operators.outliers import upper_bound

log = logging.getLogger(__name__)

PARTITION_COLUMNS = schemas.BRONZE_PARTITION.names
ZONE_MONTH_KEY = [*PARTITION_COLUMNS, "pickup_location_id"]

# Inclusive bounds for a plausible trip.
DISTANCE_RANGE_MILES = (0, 100)
PASSENGER_COUNT_RANGE = (1, 6)
DURATION_RANGE_MINUTES = (1, 240)

# Row count metrics for the silver job: rows read, then rows remaining after each record check.
STAGES = ("rows_read", "time_ordered", "complete", "in_month")


def rename_columns(bronze_df: DataFrame) -> DataFrame:
    """Rename all columns to their canonical names, keeping the first column on a collision."""
    names = [canonical_name(name) for name in bronze_df.columns]
    unique_names = [
        name if names.index(name) == i else f"_clash{i}" for i, name in enumerate(names)
    ]
    return bronze_df.toDF(*unique_names).drop(*set(unique_names) - set(names))


def cast_columns(renamed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast to the trip schema, with missing columns as null. Retain partition and `keep` columns."""
    source_types = {field.name: field.dataType for field in renamed_df.schema}
    missing_cols = [
        name for name in schemas.TYPED_TRIP.names if name not in source_types
    ]
    if missing_cols:
        log.warning(
            "bronze lacks these columns, which count as null: %s",
            ", ".join(missing_cols),
        )
    typed_cols = [
        (
            F.lit(None).cast(field.dataType).alias(field.name)
            if field.name in missing_cols
            else convert(
                F.col(field.name), source_types[field.name], field.dataType
            ).alias(field.name)
        )
        for field in schemas.TYPED_TRIP
    ]
    return renamed_df.select(*typed_cols, *PARTITION_COLUMNS, *keep)


def zero_cash_tips(trips: DataFrame) -> DataFrame:
    """Set cash tips to zero. Meters do not capture them, so any reported value is noise."""
    paid_cash = F.col("payment_type") == PAYMENT_CODES["cash"]
    return trips.withColumn(
        "tip_amount", F.when(paid_cash, 0.0).otherwise(F.col("tip_amount"))
    )


def with_time_attributes(trips: DataFrame) -> DataFrame:
    """Add pickup hour, pickup date and trip duration. Negative durations become null."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    return trips.withColumns(
        {
            "trip_duration_minutes": clock.minutes_between(pickup, dropoff),
            "pickup_hour": F.hour(pickup),
            "pickup_date": F.to_date(pickup),
        }
    )


def standardize(bronze_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast bronze columns, zero cash tips and add time attributes. No rows are dropped."""
    return with_time_attributes(
        zero_cash_tips(cast_columns(rename_columns(bronze_df), keep))
    )


def expected_partition(pickup_col: str) -> dict[str, Column]:
    """Derive a record's expected partition values from the date or timestamp in `pickup_col`."""
    return dict(
        zip(
            PARTITION_COLUMNS,
            (clock.year_partition(pickup_col), clock.month_partition(pickup_col)),
            strict=True,
        )
    )


def is_in_expected_partition(pickup_col: str) -> Column:
    """Check whether a record's partition columns match its `expected_partition`."""
    return passes_all(
        F.col(name) == expected
        for name, expected in expected_partition(pickup_col).items()
    )


def record_checks() -> dict[str, Column]:
    """Return the checks that qualify a record as a candidate for its month, by rejection reason."""
    required_cols = ("pickup_location_id", "dropoff_location_id", "trip_distance")
    return {
        "time_order": F.col("pickup_datetime") < F.col("dropoff_datetime"),
        "missing_key": passes_all(F.col(name).isNotNull() for name in required_cols),
        "wrong_month": is_in_expected_partition("pickup_date"),
    }


def plausibility_rules() -> dict[str, Column]:
    """Return candidate validation rules by name. Requires `fare_upper_bound`; null fails a rule."""
    passengers = F.col("passenger_count")
    payment = F.col("payment_type")
    is_empty_no_charge = (passengers == 0) & (payment == PAYMENT_CODES["no_charge"])
    undisputed_codes = [
        code for code, label in PAYMENT_TYPES.items() if label != "dispute"
    ]
    return {
        "distance": F.col("trip_distance").between(*DISTANCE_RANGE_MILES),
        "fare": F.col("fare_amount") >= 0,
        "tip": F.col("tip_amount") >= 0,
        "total": F.col("total_amount") >= 0,
        "passengers": passengers.between(*PASSENGER_COUNT_RANGE) | is_empty_no_charge,
        "payment": payment.isin(undisputed_codes),
        "fare_bound": F.col("fare_amount") <= F.col("fare_upper_bound"),
        "rate_code": F.col("rate_code").isin(*RATE_CODES),
        "duration": F.col("trip_duration_minutes").between(*DURATION_RANGE_MINUTES),
    }


def candidates(trips: DataFrame) -> DataFrame:
    """Return the standardized trips that pass the record checks."""
    return trips.where(passes_all(record_checks().values()))


def zone_statistics(trips: DataFrame) -> Lookup:
    """Compute the `STAGES` row counts and candidate fare statistics per partition and pickup zone.

    The statistics include candidates that fail the plausibility rules. Aggregating and joining back
    instead of using a window avoids shuffling the trips and prevents skew from busy zones.
    """
    checks = dict(enumerate(record_checks().values()))
    checks_passed = F.col("checks_passed")
    checked_trips = trips.withColumn(
        "checks_passed", F.coalesce(first_failure(checks), F.lit(len(checks)))
    ).withColumn("fare", F.when(checks_passed == len(checks), F.col("fare_amount")))
    # Floating-point error from summing identical fares could put them above their own upper bound.
    is_constant = (F.min("fare") == F.max("fare")) & (F.count("fare") > 1)
    stats_df = checked_trips.groupBy(*ZONE_MONTH_KEY).agg(
        *(
            F.count_if(checks_passed >= min_checks).alias(stage)
            for min_checks, stage in enumerate(STAGES)
        ),
        F.count("fare").alias("fares"),
        F.when(is_constant, F.min("fare")).otherwise(F.avg("fare")).alias("fare_mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp("fare")).alias("fare_stddev"),
    )
    fare_bound = upper_bound(F.col("fare_mean"), F.col("fare_stddev"))
    return Lookup(stats_df.withColumn("fare_upper_bound", fare_bound), ZONE_MONTH_KEY)


def with_fare_bounds(trips: DataFrame, zone_stats: Lookup | None = None) -> DataFrame:
    """Add the `fare_upper_bound` for each trip's zone and month; null with fewer than two fares."""
    return (zone_stats or zone_statistics(trips)).join(
        trips, columns=["fare_upper_bound"]
    )


def with_rejection_reasons(
    trips: DataFrame, zone_stats: Lookup | None = None
) -> DataFrame:
    """Add a rejection `reason` to standardized trips; null for trips accepted into silver.

    Filter on this column rather than rule by rule. Spark would push each rule down with its own
    copy of the casts, and the generated code would grow too large for the JVM to compile.
    """
    reason = first_failure(record_checks() | plausibility_rules())
    return with_fare_bounds(trips, zone_stats).withColumn("reason", reason)


def filter_valid_trips(trips: DataFrame, zone_stats: Lookup | None = None) -> DataFrame:
    """Return the standardized trips that pass all record checks and plausibility rules."""
    return (
        with_rejection_reasons(trips, zone_stats)
        .where(F.col("reason").isNull())
        .select(*trips.columns)
    )


def with_labels(trips: DataFrame) -> DataFrame:
    """Replace rate and payment codes with their labels."""
    return trips.withColumns(
        {
            "rate_code": decode(F.col("rate_code"), RATE_CODES),
            "payment_type": decode(F.col("payment_type"), PAYMENT_TYPES),
        }
    )


def silver_trips(trips: DataFrame, zone_stats: Lookup | None = None) -> DataFrame:
    """Convert valid standardized trips to the silver schema, with partition `year` and `month`."""
    partition_cols = (
        F.col(src).alias(dst)
        for src, dst in zip(
            PARTITION_COLUMNS, schemas.MONTH_PARTITION.names, strict=True
        )
    )
    labelled_trips = with_labels(filter_valid_trips(trips, zone_stats))
    return labelled_trips.select(*schemas.SILVER_TRIPS.names, *partition_cols)


def rejected_records(bronze_df: DataFrame) -> DataFrame:
    """Return the rejected bronze rows unchanged, with the first failed check as `reason`."""
    raw_cols = [f"raw_{i}" for i in range(len(bronze_df.columns))]
    with_raw_df = bronze_df.select("*", "*").toDF(*bronze_df.columns, *raw_cols)
    rejected_df = with_rejection_reasons(standardize(with_raw_df, keep=raw_cols)).where(
        F.col("reason").isNotNull()
    )
    return rejected_df.select(*raw_cols, "reason").toDF(*bronze_df.columns, "reason")
