"""Shared aggregate and grouping expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.clock import month_start


def trips() -> Column:
    """Return the row count, aliased as `trips`."""
    return F.count("*").alias("trips")


def revenue() -> Column:
    """Return the sum of `total_amount`, aliased as `revenue`."""
    return F.sum("total_amount").alias("revenue")


def sums(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def pickup_month() -> Column:
    """Return `pickup_date` truncated to the month, aliased as `pickup_month`."""
    return month_start("pickup_date").alias("pickup_month")
