"""Read snapshots: folders that store each table as a `<name>.parquet` file or subfolder.

A lakehouse root can also be read as a snapshot of its three layers. Snapshots are read-only: a job
that modifies tables works on a copy in its own lakehouse.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.months import Month
from farehouse.operators.deliveries import as_text_records
from farehouse.operators.star import Star
from farehouse.session import unique_name
from farehouse.sources.bronze import read_bronze
from farehouse.sources.files import get_temp_path
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import read_or_empty, read_parquet, stream_parquet


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if (landed_df := _read_landed_table(spark, folder, name)) is not None:
        return landed_df
    return read_parquet(
        spark, _resolve_table_path(spark, folder, name), schemas.TABLES[name]
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables with their declared schemas."""
    return [read_table(spark, folder, name) for name in names]


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, returning an empty DataFrame if it is missing."""
    return read_or_empty(
        spark, _resolve_table_path(spark, folder, name), schemas.TABLES[name]
    )


def read_raw_bronze(
    spark: SparkSession, folder: str, months: Collection[Month] | None = None
) -> DataFrame:
    """Read bronze data as stored, skipping files outside `months` where possible."""
    if (landed_df := _read_landed_table(spark, folder, "bronze_trips")) is not None:
        return landed_df
    return read_bronze(
        spark, _resolve_table_path(spark, folder, "bronze_trips"), months
    )


def read_star(spark: SparkSession, folder: str, missing_ok: bool = False) -> Star:
    """Read the gold star schema. With `missing_ok`, missing tables are treated as empty."""
    reader = read_optional_table if missing_ok else read_table
    return Star(lambda name: reader(spark, folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    path = _resolve_table_path(spark, folder, name)
    if (landed_df := _read_landed_table(spark, folder, name)) is not None:
        path = get_temp_path(spark, unique_name(name))
        landed_df.write.parquet(path)
    return stream_parquet(spark, path, schemas.TABLES[name])


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    layer_table = {
        table.name: table for table in Lakehouse(spark, folder).layer_tables
    }.get(name)
    return (
        layer_table.path
        if layer_table and layer_table.exists()
        else f"{folder}/{name}.parquet"
    )


def _read_landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Build table `name` from landed text and Parquet data, or return None if not applicable."""
    lakehouse = Lakehouse(spark, folder)
    if (
        name not in ("source_files", "source_rows", "bronze_trips")
        or not lakehouse.downloads.exists()
    ):
        return None
    if name == "source_files":
        return lakehouse.downloads.read().select(*schemas.CHECKED_FILES.names)
    if name == "source_rows":
        parquet_rows_df = as_text_records(
            lakehouse.downloads.read(), lakehouse.landed_files.read()
        )
        return (
            lakehouse.landed_records.read()
            .select(*parquet_rows_df.columns)
            .union(parquet_rows_df)
        )
    return (
        lakehouse.bronze_trips.read()
        .union(lakehouse.landed_parquet())
        .union(lakehouse.landed_text())
    )
