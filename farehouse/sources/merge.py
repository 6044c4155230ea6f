"""Idempotent merge and compaction operations on Parquet tables, safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.bloom import bloom_prefilter
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint_with_metrics
from farehouse.operators.multisets import null_safe_anti_join
from farehouse.sources.tables import ParquetTable

SMALL_FILE_BYTES = 4 * 1024 * 1024


def upsert(table: ParquetTable, source_df: DataFrame) -> DataFrame:
    """Upsert `source_df` on the table's unique ID; return each ID with a `was_stored` flag.

    IDs are looked up in the source rows' partitions first. Other partitions are scanned only for
    unmatched IDs at or below the table's ID high-water mark. That scan reads only the ID column and
    skips files whose statistics rule those IDs out.
    """
    key = table.id_column
    id_lookup = _build_key_lookup(
        table, source_df.select(key, *table.partition_by), [key], salts=1
    )
    source_partitions = id_lookup.measures["partitions"]
    matched_df, rewrite_partitions = _find_existing_keys(
        table, id_lookup, table.read_for_update(source_partitions)
    )
    if table.partitions() - set(source_partitions):
        unmatched_df = id_lookup.rows.where(F.col(key) <= table.largest_id()).join(
            matched_df, key, "left_anti"
        )
        unmatched_lookup = Lookup(
            unmatched_df.select(key),
            [key],
            salts=1,
            lowest=F.min(key),
            highest=F.max(key),
        )
        if unmatched_lookup.measures["lowest"] is not None:
            in_range = F.col(key).between(
                unmatched_lookup.measures["lowest"],
                unmatched_lookup.measures["highest"],
            )
            moved_df, old_partitions = _find_existing_keys(
                table,
                unmatched_lookup,
                table.read().where(~table.within(source_partitions) & in_range),
            )
            matched_df = matched_df.union(moved_df)
            rewrite_partitions = rewrite_partitions | old_partitions
    _rewrite_or_append(table, id_lookup, source_df, rewrite_partitions)
    replaced_df = matched_df.withColumn("was_stored", F.lit(True))
    return id_lookup.rows.select(key).join(replaced_df, key, "left").fillna(False)


def replace_by_key(
    table: ParquetTable, keys_df: DataFrame, source_df: DataFrame
) -> None:
    """Replace the existing rows that match `keys_df` with `source_df`.

    `keys_df` must be distinct and contain every key in `source_df`. The keys include the partition
    columns, so no other partitions are read.
    """
    if not table.exists():
        table.append(source_df)
        return
    lookup = _build_key_lookup(table, keys_df, keys_df.columns)
    _, rewrite_partitions = _find_existing_keys(
        table, lookup, table.read_for_update(lookup.measures["partitions"])
    )
    _rewrite_or_append(table, lookup, source_df, rewrite_partitions)


def _build_key_lookup(
    table: ParquetTable, df: DataFrame, key_cols: Sequence[str], **options: int
) -> Lookup:
    return Lookup(
        df, key_cols, **options, partitions=F.collect_set(table.partition_name())
    )


def _find_existing_keys(
    table: ParquetTable, lookup: Lookup, existing_df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the `lookup` keys found in `existing_df` and the partitions that contain them."""
    if not lookup.fits_in_memory:
        existing_df = bloom_prefilter(existing_df, lookup.rows, lookup.keys)
    matched_df = lookup.join(existing_df, "left_semi", columns=[])
    matched_df, metrics = checkpoint_with_metrics(
        matched_df.select(
            *dict.fromkeys([*lookup.keys, *table.partition_by])
        ).distinct(),
        partitions=F.collect_set(table.partition_name()),
    )
    return matched_df.select(*lookup.keys), set(metrics["partitions"])


def _rewrite_or_append(
    table: ParquetTable,
    lookup: Lookup,
    source_df: DataFrame,
    rewrite_partitions: set[str],
) -> None:
    """Rewrite the partitions that contain replaced rows and only append to the others."""
    if rewrite_partitions:
        unchanged_df = lookup.join(
            table.read(rewrite_partitions), "left_anti", columns=[]
        )
        table.exchange(
            unchanged_df.unionByName(source_df.select(*unchanged_df.columns)),
            rewrite_partitions,
        )
    elif lookup.measures["partitions"]:
        table.append(source_df)


def append_missing(
    table: ParquetTable,
    source_df: DataFrame,
    key_cols: Sequence[str],
    also_in: Collection[str] = (),
) -> None:
    """Append rows whose key is not yet in their partitions or `also_in`. Matching is null-safe."""
    if table.exists():
        existing_df = table.read_for_update({*table.partitions_of(source_df), *also_in})
        source_df = null_safe_anti_join(source_df, existing_df, key_cols)
    table.append(source_df)


def compact(table: ParquetTable, small_bytes: int = SMALL_FILE_BYTES) -> set[str]:
    """Compact the small files in each partition that has several, and return those partitions."""
    table.recover()
    fragmented_df = (
        table.files()
        .where(F.col("length") < small_bytes)
        .groupBy(table.partition_name())
        .agg(F.collect_list(F.substring_index("path", "/", -1)).alias("names"))
        .where(F.size("names") > 1)
    )
    small_files = [
        (partition, name)
        for partition, names in fragmented_df.collect()
        for name in names
    ]
    if small_files:
        table.exchange(
            table.cluster(table.read_files(small_files)),
            data_files=small_files,
            clustered=True,
        )
    return {partition for partition, _ in small_files}
