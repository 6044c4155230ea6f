"""Streaming jobs for the bronze layer: record landing and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse import schemas
from farehouse.operators.cleaning import is_in_expected_partition
from farehouse.operators.deliveries import LANDED
from farehouse.operators.joins import Lookup
from farehouse.plans import landing
from farehouse.session import run_concurrently
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import append_missing
from farehouse.sources.tables import NULL_PARTITION, ParquetTable
from farehouse.streaming.runner import MicroBatch, start


def land_records(
    lake: Lakehouse,
    files_df: DataFrame,
    records_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Land a stream of records from the files in the static `files_df` or earlier downloads.

    Records from rejected, replaced or unknown files go to `lake.rejected_records` with that status.
    """
    landing.register_pending_downloads(lake, files_df)
    file_status_df = lake.downloads.read().select("file_id", "status", "year", "month")
    downloads = Lookup(file_status_df, ["file_id"])

    def write_batch(batch: MicroBatch) -> None:
        def append(table: ParquetTable, df: DataFrame) -> None:
            if batch.may_repeat:
                append_missing(table, df, ["file_id", "row_no"])
            else:
                table.append(df)

        enriched_df = downloads.join(batch.rows).fillna({"status": "unknown_file"})
        is_landed = F.col("status") == LANDED
        run_concurrently(
            lake.spark,
            lambda: append(lake.landed_records, enriched_df.where(is_landed)),
            lambda: append(lake.rejected_records, enriched_df.where(~is_landed)),
        )

    return start(lake, "landing", records_df, write_batch, every)


def distinct_records_table(lake: Lakehouse) -> ParquetTable:
    """Return the target table of `deduplicate`."""
    schema = schemas.schema(
        schemas.METER_RECORD, pickup_date=schemas.DATE, day=schemas.DATE
    )
    return lake.table("bronze", "distinct_records", schema, "day")


def deduplicate(
    lake: Lakehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate streamed meter records across all source partitions and store the result.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Instead, each
    batch is deduplicated against the target table, reading only its own pickup dates.

    A date gets its own partition once one of its records arrives in the matching source month.
    Until then (indefinitely, if the meter's clock was wrong), its records go to a shared null
    partition that every batch is checked against.
    """
    table = distinct_records_table(lake)
    columns = schemas.METER_RECORD.names

    def write_batch(batch: MicroBatch) -> None:
        day = F.to_date("tpep_pickup_datetime")
        valid_days_df = batch.rows.where(
            is_in_expected_partition("tpep_pickup_datetime")
        ).select(day.alias("day"))
        is_valid_day = table.within(
            table.partitions() | table.partitions_of(valid_days_df)
        )
        df = (
            batch.rows.select(*columns)
            .distinct()
            .withColumns({"pickup_date": day, "day": day})
        )
        df = df.withColumn("day", F.when(is_valid_day, day))
        append_missing(table, df, columns, also_in=[NULL_PARTITION])

    return start(lake, "deduplicate", bronze, write_batch, every)
