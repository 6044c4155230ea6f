"""Per-group operations on pre-aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint_with_metrics

TASK_ROWS_SETTING = "spark.farehouse.taskRowLimit"
DEFAULT_TASK_ROWS = 500_000


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups within the task row limit and oversized groups (None if absent)."""
    limit = get_task_row_limit(df.sparkSession)
    df, metrics = checkpoint_with_metrics(df, rows_in_all=F.count("*"))
    if metrics["rows_in_all"] <= limit:
        return df, None
    oversized_groups = df.groupBy(*keys).count().where(F.col("count") > limit)
    oversized_lookup = Lookup(oversized_groups, keys, groups=F.count("*"))
    if not oversized_lookup.measures["groups"]:
        return df, None
    return oversized_lookup.join(df, "left_anti"), oversized_lookup.join(
        df, "left_semi"
    )


def share_within_group(measure: str, *keys: str) -> Column:
    """Return `measure` as a fraction of its total per `keys` group; null if the total is 0."""
    return F.try_divide(F.col(measure), F.sum(measure).over(Window.partitionBy(*keys)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Aggregate all of `df` as a scalar subquery; Spark reuses the shuffle that produced `df`."""
    return df.agg(aggregate).scalar()


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per group, sorted by `order_by`, with a 1-based `position`."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
