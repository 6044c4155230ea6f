"""Surrogate key generation for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import columnar_checkpoint


def largest_id(id_col: str) -> Column:
    """Return an aggregate for the maximum id (0 for an empty table), after which new ids start."""
    return F.coalesce(F.max(id_col), F.lit(0))


def with_unique_ids(df: DataFrame, id_col: str, last_id: int) -> DataFrame:
    """Add unique ids greater than `last_id`, without a shuffle or a second pass.

    Each partition uses its own id range, which leaves gaps. A retried task reuses only its own
    range, so ids stay unique. Apply this last before a write and read the ids back from the table.
    """
    return df.withColumn(id_col, F.monotonically_increasing_id() + F.lit(last_id + 1))


def with_gapless_ids(
    df: DataFrame, id_col: str, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Add deterministic, consecutive ids starting at `last_id + 1`, sorted by `order_by`.

    The rows are range-partitioned, sorted and checkpointed. A row's position is the row count of
    preceding partitions plus its position within its own. Only the partition sizes are processed
    in a single task. Ties are broken by input partition id, so heavily duplicated rows are spread
    over many partitions.
    """
    sorted_df = columnar_checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = sizes.select("_range", (preceding_rows - F.col("first")).alias("_shift"))
    position = F.col("_place") + F.col("_shift") + 1
    joined = Lookup(offsets, ["_range"]).join(sorted_df, "inner")
    return joined.select(*df.columns, (position + F.lit(last_id)).alias(id_col))
