"""Monetary amounts as integer cents, so that sums and comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VALID_AMOUNT = 1e9


def nearest_whole(number: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero.

    Equivalent to Spark's `round`, but avoids allocating a `BigDecimal` for every value.
    """
    truncated = number.cast("bigint")
    return truncated + ((number - truncated) * 2).cast("bigint")


def to_cents(amount: str) -> Column:
    """Convert a cleaned amount to cents."""
    return nearest_whole(F.col(amount) * 100)


def to_valid_cents(amount: str) -> Column:
    """Convert a raw amount to cents, or null if it is missing, NaN or out of range."""
    return F.when(F.abs(amount) < MAX_VALID_AMOUNT, to_cents(amount))


def to_decimal_cents(amount: str) -> Column:
    """Convert a raw amount to decimal cents, exact up to 38 digits, or null if not a number."""
    return F.round(F.col(amount) * 100).try_cast("decimal(38, 0)")


def total(amount: Column | str) -> Column:
    """Sum an amount, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0))
