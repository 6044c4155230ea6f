"""Spark tuning for reading and writing partitioned tables. Session settings take precedence."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

from farehouse.session import default_setting


def tune_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Run partition discovery with one task per core instead of Spark's one per folder."""
    cores = str(spark.sparkContext.defaultParallelism)
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


@contextmanager
def for_writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session so partitioned writes of wide rows use all cores."""
    settings = {
        # Opening a file per partition is slow regardless of row count.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        # A filter may leave rows in only a few input splits.
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        # The JIT optimizes several short generated methods faster than a single long one.
        "spark.sql.codegen.hugeMethodLimit": "3000",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(default_setting(spark, key, value))
        yield
