"""Upper outlier bounds based on each group's mean and standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.groups import split_by_group_size
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint_with_metrics

# Standard deviations above the mean at which a value becomes an outlier.
STDDEV_THRESHOLD = 3


def upper_bound(mean: Column, stddev: Column) -> Column:
    """Return the largest value that is not an outlier."""
    return mean + STDDEV_THRESHOLD * stddev


def compute_converged_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's upper bound by iterative sigma clipping until no outliers remain.

    Returns one row per group with two or more values: `keys`, the number of `values`, how many are
    `kept`, the number of `passes` that removed outliers, and the `first_bound` and `final_bound`.

    Operates on a histogram of each group's distinct values. A group that has too many of them for
    one task is trimmed in distributed passes.
    """
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    small_groups, large_groups = split_by_group_size(histogram, keys)
    bounds = _trim_single_pass(small_groups, keys)
    if large_groups is not None:
        bounds = bounds.unionByName(_trim_iteratively(large_groups, keys))
    return bounds.where(F.col("values") > 1)


def _bound_from_sums(
    min_value: Column, count: Column, total: Column, sum_squares: Column
) -> Column:
    """Compute the upper bound from the sum and sum of squares of offsets from `min_value`."""
    variance = F.greatest(sum_squares - total * total / count, F.lit(0.0)) / F.greatest(
        count - 1, F.lit(1)
    )
    return upper_bound(min_value + total / count, F.sqrt(variance))


def _moment_terms() -> list[Column]:
    offset = F.col("value") - F.col("lowest")
    frequency = F.col("copies")
    return [frequency, frequency * offset, frequency * offset * offset]


def _trim_single_pass(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the converged bounds from running sums, without repeated trimming passes.

    Each pass retains the values up to some cutoff, so running sums give the bound for every
    possible cutoff. Removing outliers lowers the mean and standard deviation, so no pass skips a
    cutoff that lies within its own bound: the highest such cutoff is final. Only the values above
    it are traversed, to count the passes.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = [F.sum(term).over(running_window) for term in _moment_terms()]
    cutoffs = histogram.withColumn(
        "lowest", F.min("value").over(running_window)
    ).select(
        *keys,
        "value",
        sums[0].alias("left"),
        _bound_from_sums(F.col("lowest"), *sums).alias("bound"),
    )
    final_cutoff = F.max(F.when(F.col("value") <= F.col("bound"), F.col("value"))).over(
        group_window
    )
    tails = (
        cutoffs.withColumn("final_top", final_cutoff)
        .where(F.col("value") >= F.col("final_top"))
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("value", "left", "bound")), False
            ).alias("tail")
        )
    )
    first = F.element_at("tail", 1)
    final = F.element_at("tail", -1)

    def count_passes(acc: Column, cutoff: Column) -> Column:
        next_acc = F.struct(
            cutoff["bound"].alias("bound"), (acc["passes"] + 1).alias("passes")
        )
        is_next_cutoff = (cutoff["value"] < first["value"]) & (
            cutoff["value"] <= acc["bound"]
        )
        return F.when(is_next_cutoff, next_acc).otherwise(acc)

    initial_acc = F.struct(first["bound"].alias("bound"), F.lit(0).alias("passes"))
    return tails.select(
        *keys,
        first["left"].alias("values"),
        final["left"].alias("kept"),
        F.aggregate("tail", initial_acc, count_passes)["passes"].alias("passes"),
        first["bound"].alias("first_bound"),
        final["bound"].alias("final_bound"),
    )


def _trim_iteratively(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim outliers with one distributed aggregation per pass, skipping converged groups."""
    unconverged = histogram.groupBy(*keys).agg(
        F.min("value").alias("lowest"), F.max("value").alias("bound")
    )
    sums = [F.sum(term) for term in _moment_terms()]
    has_outliers = F.col("top") > F.col("bound")
    bounds_per_pass = []
    while True:
        joined = Lookup(unconverged, keys).join(histogram, "inner", ["lowest", "bound"])
        bounds, metrics = checkpoint_with_metrics(
            joined.where(F.col("value") <= F.col("bound"))
            .groupBy(*keys, "lowest")
            .agg(
                sums[0].alias("left"),
                F.max("value").alias("top"),
                _bound_from_sums(F.col("lowest"), *sums).alias("bound"),
            ),
            unstable=F.count_if(has_outliers),
        )
        bounds_per_pass.append(bounds)
        if not metrics["unstable"]:
            break
        unconverged = bounds.where(has_outliers)
    return (
        reduce(DataFrame.unionByName, bounds_per_pass)
        .groupBy(*keys)
        .agg(
            F.max("left").alias("values"),
            F.min("left").alias("kept"),
            F.count_if(has_outliers).cast("int").alias("passes"),
            F.max_by("bound", "left").alias("first_bound"),
            F.min_by("bound", "left").alias("final_bound"),
        )
    )
