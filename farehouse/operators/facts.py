"""Build, update and compare fact rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.operators.bloom import bloom_prefilter
from farehouse.operators.dimensions import (
    DIMENSIONS,
    PAYMENT_TYPE,
    RATE_CODE,
    TIME,
    Dimension,
)
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint
from farehouse.operators.multisets import split_duplicate_candidates
from farehouse.operators.star import Star

DIMENSION_IDS = [dimension.id for dimension in DIMENSIONS]
FACT_VALUES = [name for name in schemas.FACT_TRIPS.names if name != "trip_id"]

# Sort order for assigning gapless trip ids.
TRIP_ORDER = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
]


def filter_trips_after(silver: DataFrame, last_date: date | None) -> DataFrame:
    """Return trips picked up after `last_date`, pruning older month partitions if present."""
    if last_date is None:
        return silver
    if set(schemas.MONTH_PARTITION.names) <= set(silver.columns):
        partition_month = F.concat_ws("-", *schemas.MONTH_PARTITION.names)
        silver = silver.where(
            partition_month >= f"{last_date.year:04}-{last_date.month:02}"
        )
    return silver.where(F.col("pickup_date") > last_date)


def with_dimension_ids(trips: DataFrame, ids: Mapping[Dimension, Lookup]) -> DataFrame:
    """Left-join each dimension's id to silver trips; a null natural key gives a null id."""
    for dimension, lookup in ids.items():
        trips = lookup.join(trips, columns=[dimension.id])
    return trips


def version() -> Column:
    """Return the sort key that orders updates to the same trip."""
    return F.struct("revised_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each trip, using partial aggregation before the shuffle."""
    latest_update = F.max_by(F.struct(*updates.columns), version())
    return (
        updates.groupBy("trip_id").agg(latest_update.alias("newest")).select("newest.*")
    )


def drop_stale_updates(updates: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Return the latest update for each trip, unless `applied_updates` has a newer version.

    The update history keeps growing, so it is prefiltered by the affected trips before the shuffle.
    """
    applied_by_trip = bloom_prefilter(applied_updates, updates, ["trip_id"]).groupBy(
        "trip_id"
    )
    return (
        get_latest_updates(updates)
        .join(applied_by_trip.agg(F.max(version()).alias("applied")), "trip_id", "left")
        .where(F.col("applied").isNull() | (version() >= F.col("applied")))
        .drop("applied")
    )


def find_duplicate_trips(star: Star) -> DataFrame:
    """Return fact rows that duplicate a trip with a smaller id, reported as `kept_trip_id`.

    Rows are compared by their dimensions' natural keys, since different loads may have assigned
    different surrogate keys to the same members.
    """
    dimensions = (TIME, RATE_CODE, PAYMENT_TYPE)
    measures = [name for name in FACT_VALUES if name not in DIMENSION_IDS]
    _, candidates = split_duplicate_candidates(star.fact, measures)
    dedup_key = F.struct(*measures, *(dimension.member for dimension in dimensions))
    keyed_trips = checkpoint(
        star.label(candidates, *dimensions).select("trip_id", dedup_key.alias("trip"))
    )
    canonical_ids = keyed_trips.groupBy("trip").agg(
        F.min("trip_id").alias("kept_trip_id")
    )
    return (
        Lookup(canonical_ids, ["trip"])
        .join(keyed_trips, "inner")
        .where(F.col("trip_id") != F.col("kept_trip_id"))
        .select("trip_id", "kept_trip_id", "trip.pickup_date", "trip.total_amount")
    )


def get_canonical_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Return one row per id in `dimension`, with its member's smallest id as `kept_id`."""
    canonical_id = F.min(dimension.id).over(Window.partitionBy(dimension.member))
    return star.members(dimension).withColumn("kept_id", canonical_id)


def remap_foreign_keys(star: Star) -> DataFrame:
    """Remap the fact table's foreign keys to each member's smallest id.

    Orphaned keys become null. `ids_changed` counts the keys changed in each row.
    """
    fact = star.fact.withColumn("ids_changed", F.lit(0))
    for dimension in DIMENSIONS:
        mapping = get_canonical_ids(star, dimension).select(dimension.id, "kept_id")
        changed = (~F.col("kept_id").eqNullSafe(F.col(dimension.id))).cast("int")
        remapped = {
            "ids_changed": F.col("ids_changed") + changed,
            dimension.id: F.col("kept_id"),
        }
        fact = (
            fact.join(mapping, dimension.id, "left")
            .withColumns(remapped)
            .drop("kept_id")
        )
    return fact
