"""Star schema dimensions and their incremental loads from new trips."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.codes import is_cancellation
from farehouse.operators.joins import Lookup


@dataclass(frozen=True)
class Dimension:
    """A dimension with surrogate keys.

    `member` is the natural key column, named as in silver; `attributes` derive the other columns
    from it.
    """

    table: str
    id: str
    member: str
    attributes: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=dict, hash=False
    )

    @property
    def columns(self) -> list[str]:
        """The table's columns in order."""
        return [self.id, self.member, *self.attributes]


DATE = Dimension(
    "dim_date",
    "date_id",
    "pickup_date",
    {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "day_of_week": F.dayofweek,
        "quarter": F.quarter,
    },
)
TIME = Dimension("dim_time", "time_id", "pickup_hour")
RATE_CODE = Dimension("dim_rate_code", "rate_code_id", "rate_code")
PAYMENT_TYPE = Dimension(
    "dim_payment_type",
    "payment_type_id",
    "payment_type",
    {"is_cancellation": is_cancellation},
)

# The location dimension is excluded because it uses the zone number as its key.
DIMENSIONS = (DATE, TIME, RATE_CODE, PAYMENT_TYPE)

ROUTE = ["pickup_location_id", "dropoff_location_id"]


def assign_surrogate_keys(
    existing: Mapping[Dimension, DataFrame], trips: DataFrame
) -> dict[Dimension, Lookup]:
    """Return a lookup per dimension of members in `existing` or `trips`, with an id and `is_new`.

    A member with several existing ids uses the smallest. New members are numbered in natural key
    order after the largest existing id, so the result does not depend on input partitioning.
    The trips are scanned once for all dimensions. Only the members, whose cardinality is bounded by
    the calendar and the code lists, are processed in a single task. The `extended` metric lists
    the tables with new members.
    """
    natural_keys = [dimension.member for dimension in existing]
    table_names = F.explode(F.lit([dimension.table for dimension in existing]))
    members = (
        trips.select(*natural_keys)
        .distinct()
        .withColumn("table", table_names)
        .withColumns(
            {
                dim.member: F.when(_belongs_to_dimension(dim), F.col(dim.member))
                for dim in existing
            }
        )
    )
    for dimension, df in existing.items():
        df = df.select(dimension.member, F.col(dimension.id).alias("id"))
        df = df.withColumn("table", F.lit(dimension.table))
        members = members.unionByName(df, allowMissingColumns=True)

    id_window = Window.partitionBy("table").orderBy("is_new", *natural_keys)
    max_id = F.coalesce(F.max("largest").over(id_window), F.lit(0))
    new_id = max_id + F.count_if("is_new").over(id_window)
    id_lookup = Lookup(
        members.dropna("all", subset=natural_keys)
        .groupBy("table", *natural_keys)
        .agg(F.min("id").alias("smallest"), F.max("id").alias("largest"))
        .withColumn("is_new", F.col("smallest").isNull())
        .withColumn("id", F.coalesce("smallest", new_id)),
        ["table", *natural_keys],
        extended=F.collect_set(F.when(F.col("is_new"), F.col("table"))),
    )
    return {
        dim: id_lookup.part(
            _belongs_to_dimension(dim),
            dim.member,
            F.col("id").alias(dim.id),
            F.col("is_new"),
        )
        for dim in existing
    }


def _belongs_to_dimension(dimension: Dimension) -> Column:
    return F.col("table") == dimension.table


def fill_missing_attributes(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Derive missing or null attributes of `members`, preserving existing values."""
    attributes = {}
    for name, derive in dimension.attributes.items():
        derived = derive(F.col(dimension.member))
        attributes[name] = (
            F.coalesce(F.col(name), derived) if name in members.columns else derived
        )
    return members.withColumns(attributes)


def get_new_dimension_rows(dimension: Dimension, id_lookup: Lookup) -> DataFrame:
    """Return the rows to insert into `dimension`, given its `assign_surrogate_keys` lookup."""
    return fill_missing_attributes(dimension, id_lookup.rows.where("is_new")).select(
        *dimension.columns
    )


def merge_dimension_members(
    existing: Mapping[Dimension, DataFrame], trips: DataFrame
) -> dict[Dimension, DataFrame]:
    """Return each dimension's distinct existing rows plus one row per new member in `trips`."""
    merged = {}
    for dimension, id_lookup in assign_surrogate_keys(existing, trips).items():
        deduplicated = (
            fill_missing_attributes(dimension, existing[dimension])
            .select(*dimension.columns)
            .distinct()
        )
        merged[dimension] = deduplicated.unionByName(
            get_new_dimension_rows(dimension, id_lookup)
        )
    return merged


def _extract_trip_zones(trips: DataFrame) -> DataFrame:
    """Extract the pickup and dropoff zones of `trips`; an airport fee flags both as airports."""
    return trips.select(
        F.explode(F.array(*ROUTE)).alias("location_id"),
        F.coalesce(F.col("airport_fee") > 0, F.lit(False)).alias("is_airport"),
    )


def deduplicate_zones(locations: DataFrame) -> DataFrame:
    """Return one row per `location_id`, with `is_airport` set if any of its rows has it set."""
    return locations.groupBy("location_id").agg(
        F.bool_or("is_airport").alias("is_airport")
    )


def merge_zones(existing: DataFrame, trips: DataFrame) -> DataFrame:
    """Merge the zones of `trips` into the location dimension, returning one row per zone.

    Airport flags are never cleared. `action` is `added`, `flagged` or `kept`; `stored_rows` is the
    zone's row count before the merge.
    """
    existing = existing.withColumn("is_stored", F.lit(True))
    is_stored = F.col("is_stored")
    is_airport = F.col("is_airport")
    zones = (
        existing.unionByName(_extract_trip_zones(trips), allowMissingColumns=True)
        .groupBy("location_id")
        .agg(
            (F.count_if(is_airport) > 0).alias("is_airport"),
            (F.count_if(is_stored & is_airport) > 0).alias("was_airport"),
            F.count_if(is_stored).alias("stored_rows"),
        )
    )
    action = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(is_airport & ~F.col("was_airport"), "flagged")
        .otherwise("kept")
    )
    return zones.select(
        "location_id", "is_airport", action.alias("action"), "stored_rows"
    )
