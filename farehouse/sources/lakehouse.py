"""Table definitions and folder layout of a lakehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.functions.names import quoted
from farehouse.operators.deliveries import parse_records
from farehouse.operators.star import Star
from farehouse.schemas import BIGINT, BRONZE_PARTITION, MONTH_PARTITION, STRING, schema
from farehouse.session import unique_name
from farehouse.sources import catalog
from farehouse.sources.files import get_temp_path
from farehouse.sources.publishing import Publisher
from farehouse.sources.tables import ParquetTable

_DOWNLOAD_SCHEMA = schema(
    schemas.CHECKED_FILES, schema(file_name=STRING, status=STRING), MONTH_PARTITION
)
_TEXT_RECORD_SCHEMA = schema(schemas.SOURCE_ROWS, MONTH_PARTITION)
_REJECTED_RECORD_SCHEMA = schema(_TEXT_RECORD_SCHEMA, status=STRING)
_FILE_RECORD_SCHEMA = schema(schemas.FILE_RECORD, BRONZE_PARTITION, file_id=BIGINT)
_LOADED_FILE_SCHEMA = schema(schema(file_id=BIGINT), MONTH_PARTITION)
_SILVER_TRIP_SCHEMA = schema(schemas.SILVER_TRIPS, MONTH_PARTITION)
_REQUEST_SCHEMA = schema(schemas.RUN_REQUESTS, MONTH_PARTITION, status=STRING)


class Lakehouse:
    """The bronze, silver and gold tables under `root`, exposed to SQL as `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "farehouse"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database

        month_cols = MONTH_PARTITION.names
        bronze_partition_cols = BRONZE_PARTITION.names
        prearranged_table = partial(self.table, prearranged=True)

        self.downloads = self.table(
            "bronze", "downloads", _DOWNLOAD_SCHEMA, *month_cols
        )
        self.originals = Publisher(spark, f"{self.root}/bronze", "originals")
        self.landed_records = prearranged_table(
            "bronze", "landed_records", _TEXT_RECORD_SCHEMA, *month_cols
        )
        self.landed_files = prearranged_table(
            "bronze",
            "landed_files",
            _FILE_RECORD_SCHEMA,
            *bronze_partition_cols,
            "file_id",
        )
        self.rejected_records = prearranged_table(
            "bronze", "rejected_records", _REJECTED_RECORD_SCHEMA, "status"
        )
        self.bronze_trips = prearranged_table(
            "bronze", "bronze_trips", schemas.BRONZE_TRIPS, *bronze_partition_cols
        )
        self.silver_trips = prearranged_table(
            "silver", "silver_trips", _SILVER_TRIP_SCHEMA, *month_cols
        )
        self.fact_trips = self.table(
            "gold", "fact_trips", schemas.FACT_TRIPS, "pickup_date", id_column="trip_id"
        )
        self.dimensions = {
            name: self.table("gold", name, table_schema)
            for name, table_schema in schemas.DIMENSION_TABLES.items()
        }
        self.applied_updates = self.table(
            "control", "applied_updates", schemas.TRIP_VERSIONS
        )
        self.loaded_files = self.table(
            "control", "loaded_files", _LOADED_FILE_SCHEMA, *month_cols
        )
        self.refused_requests = self.table(
            "control", "refused_requests", _REQUEST_SCHEMA, "status"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse with its own database, lasting until the application exits."""
        name = unique_name("farehouse")
        return cls(spark, get_temp_path(spark, name), name)

    @property
    def landing_tables(self) -> list[ParquetTable]:
        """The downloads table and the landing tables for text and Parquet records."""
        return [self.downloads, self.landed_records, self.landed_files]

    @property
    def gold_tables(self) -> list[ParquetTable]:
        """The fact table and the five dimensions."""
        return [self.fact_trips, *self.dimensions.values()]

    @property
    def layer_tables(self) -> list[ParquetTable]:
        """The typed bronze table, the silver table and the gold tables."""
        return [self.bronze_trips, self.silver_trips, *self.gold_tables]

    def table(
        self,
        layer: str,
        name: str,
        table_schema: StructType,
        *partition_cols: str,
        **options: str | bool,
    ) -> ParquetTable:
        """Define a table in `layer`, partitioned by `partition_cols`."""
        return ParquetTable(
            self.spark,
            f"{self.root}/{layer}",
            name,
            table_schema,
            partition_cols,
            **options,
        )

    def landed_parquet(self, months: Collection[str] | None = None) -> DataFrame:
        """Read landed Parquet records as bronze rows, optionally for `months` such as `2019/01`."""
        table, partitions = self.landed_files, None
        if months is not None:
            partitions = [
                name for name in table.partitions() if name.rpartition("/")[0] in months
            ]
        return table.read(partitions).select(*schemas.BRONZE_TRIPS.names)

    def landed_text(self, months: Collection[str] | None = None) -> DataFrame:
        """Like `landed_parquet`, but for text records, which are parsed again on every read."""
        downloads_df = self.downloads.read(months)
        records_df = self.landed_records.read(months)
        parsed_df = parse_records(downloads_df, records_df, schemas.METER_RECORD)
        parsed_df = parsed_df.select(
            *schemas.METER_RECORD.names, *MONTH_PARTITION.names
        )
        return parsed_df.toDF(*schemas.BRONZE_TRIPS.names)

    def star(self) -> Star:
        """Return the gold star schema, read directly from storage."""
        tables = {table.name: table for table in self.gold_tables}
        return Star(lambda name: tables[name].read())

    def star_for_update(self) -> Star:
        """Complete any interrupted writes to the gold tables, then return `star()`."""
        for table in self.gold_tables:
            table.recover()
        return self.star()

    def registered_star(self) -> Star:
        """Return the gold star schema, read through the catalog."""
        return Star(lambda name: self.spark.table(self.sql_name(name)))

    def register(self, *tables: ParquetTable, discover: bool = False) -> None:
        """Register `tables` and their current partitions in the catalog.

        With `discover`, also register partitions written by other jobs.
        """
        catalog.create_database(self.spark, self.database, f"{self.root}/_catalog")
        catalog.register(self.database, *tables, discover=discover)

    def sql_name(self, table_name: str) -> str:
        """Return the quoted, database-qualified name of a registered table."""
        return quoted(self.database, table_name)
