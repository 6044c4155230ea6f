"""The landing job: ingest downloads into bronze, partitioned by the year and month in their names."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.months import Month
from farehouse.operators.deliveries import LANDED, REPLACED, classify_downloads
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint
from farehouse.sources import drops
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import replace_by_key
from farehouse.sources.tables import ParquetTable, create_empty_df, staged


def land_files(lake: Lakehouse, files: DataFrame, records: DataFrame) -> DataFrame:
    """Land `files` with all their text `records` and return the files with their status.

    Records are stored unmodified. A file replaces any earlier copy with the same name, including one
    from a previous run. Every download is logged in `lake.downloads` with its fields and its status,
    which for a rejected file is the rejection reason. A `file_id` already logged there is skipped.
    """
    downloads = _classify_with_stored_downloads(lake, files)
    _write_downloads(lake, downloads, lake.landed_records, records)
    return _filter_delivered(downloads)


def land_folder(lake: Lakehouse, folder: str) -> DataFrame:
    """Like `land_files`, but for a folder of Parquet files whose column types and names may vary.

    Only new or modified files are read. Each file with a valid name is also archived byte for byte
    in `lake.originals`, with unreadable files stored separately.
    """
    files = drops.list_deliveries(lake.spark, folder)
    existing_ids = lake.downloads.read_for_update().select("file_id")
    new_files = drops.inspect_deliveries(
        files.join(existing_ids, "file_id", "left_anti")
    )
    existing_files = files.join(new_files, "file_id", "left_anti")
    downloads = _classify_with_stored_downloads(
        lake, new_files.unionByName(existing_files, allowMissingColumns=True)
    )
    valid_name_files = downloads.where(F.col("year").isNotNull())
    valid_name_files = valid_name_files.join(
        new_files.select("file_id", "parts", "groups"), "file_id"
    )
    if not new_files.isEmpty():
        drops.archive_originals(lake.originals, valid_name_files)
    records = drops.read_records(
        valid_name_files.where(F.col("status") == LANDED), "file_id"
    )
    _write_downloads(lake, downloads, lake.landed_files, records)
    return _filter_delivered(downloads)


def register_pending_downloads(lake: Lakehouse, files: DataFrame) -> None:
    """Register downloads whose records will arrive later, and delete the copies they supersede."""
    land_files(lake, files, create_empty_df(lake.spark, schemas.SOURCE_ROWS))


@contextmanager
def landed_trips(
    lake: Lakehouse, months: Collection[Month] | None
) -> Iterator[DataFrame]:
    """Yield the landed records for `months` (all months if None) as bronze rows.

    The DataFrame is only valid inside the `with` block. Text records are parsed once into a staging
    table because the silver job reads its input twice.
    """
    for table in lake.landing_tables:
        table.recover()
    partitions = None if months is None else [month.partition for month in months]
    if not lake.landed_records.partitions(partitions):
        yield lake.landed_parquet(partitions)
        return
    with staged(lake.spark, lake.landed_text(partitions)) as parsed_records:
        yield parsed_records.union(lake.landed_parquet(partitions))


def _write_downloads(
    lake: Lakehouse, downloads: DataFrame, table: ParquetTable, records: DataFrame
) -> None:
    """Write the `records` of newly landed files to `table`. The download log is updated last."""
    if downloads.where("is_new").isEmpty():
        return
    is_newly_landed = F.col("is_new") & (F.col("status") == LANDED)
    is_replaced = F.col("status") == REPLACED
    file_partitions = Lookup(
        _places(table, downloads.where(is_newly_landed)), ["file_id"]
    )
    keys_to_replace = _places(table, downloads.where(is_newly_landed | is_replaced))
    replace_by_key(table, keys_to_replace, file_partitions.join(records, "inner"))
    for other_table in {lake.landed_records, lake.landed_files} - {table}:
        if other_table.exists():
            empty_df = create_empty_df(lake.spark, other_table.schema)
            replace_by_key(
                other_table,
                _places(other_table, downloads.where(is_replaced)),
                empty_df,
            )
    changed_partitions = lake.downloads.partitions_of(downloads.where("is_new"))
    lake.downloads.replace(downloads.where(lake.downloads.within(changed_partitions)))


def _classify_with_stored_downloads(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Classify `files` together with previous downloads for the same months.

    All `files` are flagged `is_delivered`, and those not yet logged are also flagged `is_new`.
    """
    columns = schemas.CHECKED_FILES.names
    true_lit = F.lit(True)
    files = files.unionByName(
        create_empty_df(lake.spark, schemas.CHECKED_FILES), allowMissingColumns=True
    )
    downloads = files.select(
        *columns, true_lit.alias("is_delivered"), true_lit.alias("is_new")
    )
    if lake.downloads.exists():
        months = lake.downloads.partitions_of(classify_downloads(downloads))
        existing = lake.downloads.read_for_update(months).select(*columns)
        flagged_existing = existing.join(
            downloads.select("file_id", "is_delivered"), "file_id", "left"
        )
        downloads = downloads.join(existing, "file_id", "left_anti")
        downloads = downloads.unionByName(
            flagged_existing, allowMissingColumns=True
        ).fillna(False)
    return checkpoint(classify_downloads(downloads))


def _filter_delivered(downloads: DataFrame) -> DataFrame:
    return downloads.where("is_delivered").drop("is_delivered")


def _places(table: ParquetTable, downloads: DataFrame) -> DataFrame:
    """Select each download's year, month and `file_id`, using `table`'s partition column names."""
    return downloads.select("year", "month", "file_id").toDF(
        *table.partition_by[:2], "file_id"
    )
