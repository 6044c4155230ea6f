"""Exact quantiles per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.operators.lineage import checkpoint


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `value` per group with its count (`copies`) and `sum_cols` totals."""
    grouped = df.groupBy(*keys, value.alias("value"))
    return grouped.agg(
        F.count("*").alias("copies"), *(F.sum(name).alias(name) for name in sum_cols)
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    sum_cols: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Compute each group's `size`, `quantiles` and `sum_cols` totals from `build_histogram` output.

    Quantile q lies at position q * (size - 1) of the sorted values. Between two values it is
    interpolated, or is the lower one if `interpolate` is false. Keys and values must not be null.

    The histogram is range-partitioned by keys and value into bands of roughly equal size, so a
    large group spans many bands even if its values are tightly clustered. Counts per band identify
    the bands that contain the target positions, and only those are sorted.
    """
    value = F.col("value")
    partitioned = histogram.repartitionByRange(*keys, value)
    banded = checkpoint(partitioned.withColumn("band", F.spark_partition_id()))
    positions = {name: (F.col("size") - 1) * q for name, q in quantiles.items()}

    def contains_position(position: Column) -> Column:
        return (F.col("before") <= position) & (
            position < F.col("before") + F.col("copies")
        )

    band_window = Window.partitionBy(*keys).orderBy("band")
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_positions = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]
    target_bands = (
        banded.groupBy(*keys, "band")
        .agg(*(F.sum(name).alias(name) for name in ("copies", *sum_cols)))
        .withColumns(
            {
                "before": _count_preceding_values(band_window),
                "size": F.sum("copies").over(group_window),
                **{name: F.sum(name).over(group_window) for name in sum_cols},
            }
        )
        .where(F.greatest(*map(contains_position, target_positions)))
        .drop("copies")
    )
    offset_in_band = _count_preceding_values(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    ranked = (
        banded.select(*keys, "band", "value", "copies")
        .join(target_bands, [*keys, "band"])
        .withColumn("before", F.col("before") + offset_in_band)
    )

    def compute_quantile(position: Column) -> Column:
        lower = F.max(F.when(contains_position(F.floor(position)), value))
        if not interpolate:
            return lower
        upper = F.max(F.when(contains_position(F.ceil(position)), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("size", *sum_cols)),
        *(compute_quantile(pos).alias(name) for name, pos in positions.items()),
    )


def _count_preceding_values(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("copies").over(running_window) - F.col("copies")
