"""Join a large, skewed table to a computed table of unknown size."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from farehouse.operators.lineage import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.farehouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_SALT = "_salt"
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


class Lookup:
    """A checkpointed table with one row per key, whose measured size decides the join strategy.

    Spark estimates the size of an aggregate from its input and would shuffle the large table before
    learning that the aggregate is tiny. A lookup is materialized first. If its size is within
    `spark.farehouse.broadcastLimitBytes` it is broadcast. Otherwise each join key is salted across
    `salts` shuffle partitions, which adaptive query execution splits further where needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salts: int = 16,
        **aggregates: Column,
    ):
        self.keys = list(keys)
        self.salts = salts
        self.rows, self.measures = checkpoint_with_metrics(
            rows, size=F.sum(_estimate_row_bytes(rows.schema)), **aggregates
        )
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.fits_in_memory = (self.measures["size"] or 0) <= int(limit)

    def part(self, condition: Column, key: str, *columns: Column) -> Lookup:
        """Return a filtered, projected lookup keyed by `key`, reusing the measured size."""
        subset = copy.copy(self)
        subset.rows, subset.keys = self.rows.where(condition).select(key, *columns), [
            key
        ]
        return subset

    def join(
        self,
        large_df: DataFrame,
        how: str = "left",
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join `large_df` (the left side) to the lookup's `columns` (default: all)."""
        lookup_df = (
            self.rows if columns is None else self.rows.select(*self.keys, *columns)
        )
        if self.fits_in_memory:
            return large_df.join(F.broadcast(lookup_df), self.keys, how)
        # Salt by input partition id, which spreads identical rows and is stable across retries.
        large_df = large_df.withColumn(_SALT, F.spark_partition_id() % self.salts)
        lookup_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )
        # Force a sort-merge join, or Spark could underestimate the lookup's size and broadcast it.
        return large_df.join(lookup_df.hint("merge"), [*self.keys, _SALT], how).drop(
            _SALT
        )
