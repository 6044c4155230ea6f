"""Column expressions for small numeric arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a flat or nested numeric array literal, avoiding the per-element JVM call of `lit`."""

    def to_sql_literal(value: Sequence | float) -> str:
        if isinstance(value, Sequence):
            return f"array({', '.join(map(to_sql_literal, value))})"
        return f"{value!r}D" if isinstance(value, float) else f"{value}L"

    return F.expr(to_sql_literal(values)).cast(f"array<{element_type}>")


def array_sum(counts: Column | str) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of doubles."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
