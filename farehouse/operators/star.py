"""Star schema accessors and joins that tolerate duplicate dimension rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.dimensions import Dimension, deduplicate_zones


class Star:
    """The fact table and its five dimensions, backed by a function that reads a table by name.

    A stored dimension may contain duplicate rows and multiple ids for one member. The joins here
    never fan out trips. They use no join hints: Spark knows the size of a stored dimension,
    broadcasts it if it is small, and otherwise shuffles with adaptive skew handling.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @property
    def fact(self) -> DataFrame:
        """The fact table, with one row per trip."""
        return self.table("fact_trips")

    @property
    def zones(self) -> DataFrame:
        """The deduplicated zones, with one row per `location_id` and its `is_airport` flag."""
        return deduplicate_zones(self.table("dim_location"))

    def between(self, start_date: date, end_date: date) -> Star:
        """Return this star filtered to pickup dates from `start_date` to `end_date`, inclusive."""
        fact = self.fact.where(F.col("pickup_date").between(start_date, end_date))
        return Star(lambda name: fact if name == "fact_trips" else self.table(name))

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the distinct rows of `dimension`, one per id."""
        return self.table(dimension.table).select(*dimension.columns).distinct()

    def label(
        self, df: DataFrame, *dimensions: Dimension, how: str = "left"
    ) -> DataFrame:
        """Join `df` to `dimensions` on their ids. An inner join drops null and unmatched ids."""
        for dimension in dimensions:
            df = df.join(self.members(dimension), dimension.id, how)
        return df

    def flag_airports(self, df: DataFrame, *prefixes: str) -> DataFrame:
        """Add `<prefix>_is_airport` for `pickup`, `dropoff` or both; null for an unknown zone."""
        for prefix in prefixes:
            flags = self.zones.toDF(f"{prefix}_location_id", f"{prefix}_is_airport")
            df = df.join(flags, f"{prefix}_location_id", "left")
        return df
