"""Correct ride records that are in the wrong month partition or were reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.casts import finite
from farehouse.operators.cleaning import (
    PARTITION_COLUMNS,
    expected_partition,
    is_in_expected_partition,
    rename_columns,
)
from farehouse.operators.dimensions import ROUTE
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint
from farehouse.operators.multisets import (
    null_safe_anti_join,
    split_duplicate_candidates,
)

# Records that match on these columns and on the meter vendor describe the same ride.
TIME_AND_ZONE_COLUMNS = ["pickup_datetime", "dropoff_datetime", *ROUTE]
RIDE_KEY = ["vendor_id", *TIME_AND_ZONE_COLUMNS]


def refile(bronze: DataFrame) -> DataFrame:
    """Move late, early and misplaced `bronze` records to the partition of their pickup month.

    A monthly load would drop these records. A record is moved only if the target partition exists,
    which excludes timestamps that are years off, and does not already contain it, since many are
    duplicates. Misplaced copies of the same record are deduplicated.
    """
    records = rename_columns(bronze)
    in_partition = is_in_expected_partition("pickup_datetime")
    reassigned = records.where(~in_partition).withColumns(
        expected_partition("pickup_datetime")
    )
    partitions = Lookup(
        records.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS
    )
    candidates = checkpoint(partitions.join(reassigned, "left_semi").distinct())
    existing = records.where(in_partition)
    return existing.unionByName(
        checkpoint(null_safe_anti_join(candidates, existing, records.columns))
    )


def settle(bronze: DataFrame) -> DataFrame:
    """Apply reversals and deduplicate `bronze` to at most one record per ride.

    A reversal cancels the ride's charge of the same amount, regardless of how often or in which
    partitions either appears. The highest remaining charge is kept, since a meter resends a ride
    when a tip is added. It is assigned to the pickup month's partition if any of the ride's records
    was there. Only the few duplicate candidates are grouped; all other rides skip the aggregation.
    """
    records = rename_columns(bronze)
    ride_key = [name for name in RIDE_KEY if name in records.columns]
    unique_records, candidates = split_duplicate_candidates(records, ride_key)
    cents = F.round(finite(F.col("total_amount")) * 100)
    is_reversal = F.coalesce(cents < 0, F.lit(False))
    partition_values = {
        name: F.when(F.col("came_home"), expected_value).otherwise(F.col(name))
        for name, expected_value in expected_partition("pickup_datetime").items()
    }
    deduplicated = (
        candidates.groupBy(*ride_key, F.abs(cents).alias("amount"))
        .agg(
            F.max(F.struct(*records.columns)).alias("record"),
            F.max(is_reversal).alias("undone"),
            F.max(is_in_expected_partition("pickup_datetime")).alias("came_home"),
        )
        .groupBy(*ride_key)
        .agg(
            F.max(F.when(~F.col("undone"), F.struct("amount", "record"))).alias(
                "dearest"
            ),
            F.max("came_home").alias("came_home"),
        )
        .where(F.col("dearest").isNotNull())
        .select("dearest.record.*", "came_home")
        .withColumns(partition_values)
        .drop("came_home")
    )
    return unique_records.where(~is_reversal).unionByName(checkpoint(deduplicated))
