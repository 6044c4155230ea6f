"""Bronze table reader that handles schema drift across monthly partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.months import Month
from farehouse.operators.deliveries import meter_columns
from farehouse.schemas import BRONZE_PARTITION, BRONZE_TRIPS, METER_RECORD, schema
from farehouse.session import run_concurrently
from farehouse.sources import files
from farehouse.sources.tables import ParquetTable


def read_bronze(
    spark: SparkSession, path: str, months: Collection[Month] | None = None
) -> DataFrame:
    """Read bronze with the schema inferred from its files, leaving normalization to the silver job.

    For a partitioned table, only the partitions for `months` are listed and read, and each schema
    is inferred separately. If the schemas differ, each partition is conformed to the meter record
    schema before the union.
    """
    folder, _, name = path.rpartition("/")
    table = ParquetTable(
        spark, folder, name, BRONZE_TRIPS, tuple(BRONZE_PARTITION.names)
    )
    if not any(
        entry.startswith("partition_0=") for entry in files.list_names(spark, path)
    ):
        return replace(
            table, schema=schema(_infer_schema(spark, path), BRONZE_PARTITION)
        ).read()

    partitions = sorted(
        table.partitions(None if months is None else [m.partition for m in months])
    )
    file_schemas = run_concurrently(
        spark, *(partial(_infer_schema, spark, table.folder_of(p)) for p in partitions)
    )
    partitions_by_schema = defaultdict(list)
    for partition, file_schema in zip(partitions, file_schemas, strict=True):
        partitions_by_schema[file_schema].append(partition)
    dfs_by_schema = {
        file_schema: replace(table, schema=schema(file_schema, BRONZE_PARTITION)).read(
            group
        )
        for file_schema, group in partitions_by_schema.items()
    }
    if len(dfs_by_schema) < 2:
        return next(iter(dfs_by_schema.values()), table.read([]))
    partition_columns = BRONZE_PARTITION.names
    conformed_dfs = (
        df.select(*meter_columns(file_schema), *partition_columns)
        for file_schema, df in dfs_by_schema.items()
    )
    return reduce(DataFrame.union, conformed_dfs)


def _infer_schema(spark: SparkSession, path: str) -> StructType:
    if files.exists(spark, path) and not files.list_names(spark, path):
        return METER_RECORD
    df = spark.read.option("mergeSchema", True).parquet(files.escape_glob(path))
    return df.drop(*BRONZE_PARTITION.names).schema
