"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.names import quoted
from farehouse.session import default_setting, run_concurrently
from farehouse.sources import files
from farehouse.sources.tables import NULL_PARTITION, ParquetTable

# Table property that records how many of the table's writes have been synced to the catalog.
_REGISTERED_WRITES_PROPERTY = "farehouse.writes"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create `database` in `folder` if it does not already exist."""
    if not spark.catalog.databaseExists(quoted(database)):
        location = _quote_sql_string(files.make_folder(spark, folder))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )


def register(database: str, *tables: ParquetTable, discover: bool = False) -> None:
    """Register `tables` as external tables and sync their partitions to the catalog.

    Call this after every load, as the catalog does not detect new partitions automatically. Only
    partitions written since the last call are synced, unless `discover` forces full discovery.
    """
    if tables:
        jobs = (partial(_register_table, database, table, discover) for table in tables)
        run_concurrently(tables[0].spark, *jobs)


def count_rows_by_partition(database: str, *tables: ParquetTable) -> DataFrame:
    """Count the rows visible through the catalog in each partition of the registered `tables`.

    An unpartitioned table is reported as a single partition named `all`.
    """
    queries = []
    for table in tables:
        columns = [quoted(column) for column in table.partition_by]
        string_casts = ", ".join(f"CAST({column} AS STRING)" for column in columns)
        partition_expr = f"concat_ws('/', {string_casts})" if columns else "'all'"
        group_by_clause = f"GROUP BY {', '.join(columns)}" if columns else ""
        queries.append(
            f"SELECT {_quote_sql_string(table.name)} AS table_name, {partition_expr} AS partition_name, "
            f"count(*) AS row_count FROM {quoted(database, table.name)} {group_by_clause}"
        )
    return tables[0].spark.sql(" UNION ALL ".join(queries)).where("row_count > 0")


def _register_table(database: str, table: ParquetTable, discover: bool) -> None:
    spark = table.spark
    table_name = quoted(database, table.name)
    table.recover()
    location = files.make_folder(spark, table.path)
    description = f"farehouse table at {location}"
    properties = f"TBLPROPERTIES ({_quote_sql_string(_REGISTERED_WRITES_PROPERTY)} = '{table.writes.length()}')"
    changed_partitions = None
    if not spark.catalog.tableExists(table_name):
        partition_columns = ", ".join(map(quoted, table.partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({table.schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(description)}"
        )
    elif spark.catalog.getTable(table_name).description != description:
        raise ValueError(
            f"{table_name} already stands for a table other than {location}"
        )
    elif table.partition_by and not discover:
        changed_partitions = _get_changed_partitions(table_name, table)
    if table.partition_by:
        _sync_partitions(table_name, table, changed_partitions)
        spark.sql(f"ALTER TABLE {table_name} SET {properties}")
    spark.catalog.refreshTable(table_name)


def _get_changed_partitions(table_name: str, table: ParquetTable) -> set[str] | None:
    """Return the partitions written since the table was last registered, or None if unknown."""
    log_offset = dict(
        table.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
    ).get(_REGISTERED_WRITES_PROPERTY)
    if log_offset is None:
        return None
    partitions_per_write = [
        entry.details["partitions"] for entry in table.writes.since(int(log_offset))
    ]
    return None if None in partitions_per_write else set().union(*partitions_per_write)


def _sync_partitions(
    table_name: str, table: ParquetTable, changed_partitions: set[str] | None
) -> None:
    def to_partition_spec(partition: str) -> str:
        values = (
            "NULL" if value == NULL_PARTITION else _quote_sql_string(value)
            for value in partition.split("/")
        )
        pairs = map(
            " = ".join, zip(map(quoted, table.partition_by), values, strict=True)
        )
        return f"PARTITION ({', '.join(pairs)})"

    if changed_partitions is None:
        # Skip file statistics: they cost a Spark task per folder and Parquet scans do not use them.
        with default_setting(table.spark, "spark.sql.hive.gatherFastStats", "false"):
            table.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        return
    if existing_partitions := table.partitions(among=changed_partitions):
        table.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(to_partition_spec, existing_partitions))}"
        )
    if deleted_partitions := changed_partitions - existing_partitions:
        table.spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(to_partition_spec, deleted_partitions))}"
        )
