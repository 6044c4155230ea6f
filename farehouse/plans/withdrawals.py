"""Withdraw an incorrectly loaded month from silver, the fact table and the catalog, or restore it.

Rows are copied before they are deleted. An interrupted run may therefore leave them in both places;
rerunning the same step completes the move. The fact table keeps an id high-water mark, so loads
never reuse the ids of withdrawn rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Row
from pyspark.sql import functions as F

from farehouse.months import Month
from farehouse.plans import gold
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable, create_empty_df


def get_withdrawn_table(lake: Lakehouse, table: ParquetTable) -> ParquetTable:
    """Return the table that stores the rows withdrawn from `table`."""
    return replace(table, folder=f"{lake.root}/withdrawn")


def withdraw(lake: Lakehouse, month: Month) -> None:
    """Withdraw a month's rows unchanged; raise if a different load of it is already withdrawn."""
    moves = [
        (table, get_withdrawn_table(lake, table), partitions)
        for table, partitions in _get_month_partitions(lake, month)
    ]
    _move_partitions(
        lake, moves, f"another load of {month.partition} is already set aside"
    )


def restore(lake: Lakehouse, month: Month) -> None:
    """Restore a withdrawn month with its original ids; raise if it has since been reloaded."""
    moves = [
        (get_withdrawn_table(lake, table), table, partitions)
        for table, partitions in _get_month_partitions(lake, month)
    ]
    _move_partitions(
        lake, moves, f"{month.partition} has been loaded again since it was withdrawn"
    )


def _get_month_partitions(
    lake: Lakehouse, month: Month
) -> list[tuple[ParquetTable, list[str]]]:
    # Move silver first, or a load running between the two moves would reload the month into gold.
    return [
        (lake.silver_trips, [month.partition]),
        (lake.fact_trips, month.date_partitions),
    ]


def _move_partitions(
    lake: Lakehouse,
    moves: Sequence[tuple[ParquetTable, ParquetTable, list[str]]],
    conflict_message: str,
) -> None:
    gold.require_no_pending_load(lake)
    checksums = [
        [_compute_checksum(table, partitions) for table in tables]
        for *tables, partitions in moves
    ]
    if any(
        source.rows and target.rows and source != target for source, target in checksums
    ):
        raise RuntimeError(conflict_message)
    for (source, target, partitions), (source_checksum, target_checksum) in zip(
        moves, checksums, strict=True
    ):
        if source_checksum.rows and not target_checksum.rows:
            target.replace(source.read(partitions), clustered=True)
        if source_checksum.rows:
            source.replace(create_empty_df(lake.spark, source.schema), partitions)
    lake.register(lake.silver_trips, lake.fact_trips)


def _compute_checksum(table: ParquetTable, partitions: Sequence[str]) -> Row:
    """Return the row count (`rows`) and an order-independent checksum of `partitions`."""
    checksum = F.sum(F.xxhash64(*table.schema.names).cast("decimal(38, 0)"))
    return (
        table.read_for_update(partitions)
        .agg(F.count("*").alias("rows"), checksum)
        .first()
    )
