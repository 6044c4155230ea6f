"""Correction jobs for a stored star schema: upserts, key repair and deduplication."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.operators import facts
from farehouse.operators.dimensions import DIMENSIONS, Dimension
from farehouse.operators.joins import Lookup
from farehouse.operators.star import Star
from farehouse.plans import gold
from farehouse.session import run_concurrently
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import upsert
from farehouse.sources.tables import staged


def apply_updates(lake: Lakehouse, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each trip in `updates`, regardless of input order.

    Only date partitions that gain, lose or change a row are rewritten. The fact table has no version
    column, so applied versions are tracked in a separate table and later runs ignore stale updates.
    Returns each written `trip_id` with its `action`, either `inserted` or `updated`.
    """
    gold.require_no_pending_load(lake)
    if lake.applied_updates.exists():
        latest_updates = facts.drop_stale_updates(
            updates, lake.applied_updates.read_for_update()
        )
    else:
        latest_updates = facts.get_latest_updates(updates)
    with staged(lake.spark, latest_updates) as staged_updates:
        lake.applied_updates.append(staged_updates)
        upserted = upsert(lake.fact_trips, staged_updates)
    action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    return upserted.select("trip_id", action.alias("action"))


def repair_keys(lake: Lakehouse, source: Star | None = None) -> DataFrame:
    """Keep each dimension member's smallest id, remap foreign keys to it and null out orphaned keys.

    Rewrites the affected date partitions in place, or writes all of `source` to the lakehouse if
    given. The fact table is written first: its remapped keys are also valid in the old dimensions,
    so an interruption between the writes is safe.

    Returns the written rows with their `ids_changed` count. The count is stored in the data files,
    hidden from readers of the fact table, to avoid joining the old fact table to the new one.
    """
    star = source or lake.star_for_update()
    audit_schema = schemas.schema(
        schemas.schema(ids_changed=schemas.INT), schemas.FACT_TRIPS
    )
    table = replace(lake.fact_trips, schema=audit_schema)
    dates = None
    remapped = facts.remap_foreign_keys(star)
    if source:
        table.replace(remapped)
    elif dates := table.partitions_of(remapped.where(F.col("ids_changed") > 0)):
        table.replace(remapped.where(table.within(dates)))

    def deduplicate_dimension(dimension: Dimension) -> None:
        canonical = facts.get_canonical_ids(star, dimension).where(
            F.col(dimension.id) == F.col("kept_id")
        )
        lake.dimensions[dimension.table].replace(canonical)

    run_concurrently(
        lake.spark,
        *(partial(deduplicate_dimension, dimension) for dimension in DIMENSIONS),
    )
    return table.read(dates)


def remove_duplicates(lake: Lakehouse, source: Star | None = None) -> DataFrame:
    """Deduplicate trips loaded more than once, keeping the first row, and return the removed rows.

    Rewrites the affected date partitions in place, or writes the whole deduplicated fact table of
    `source` to the lakehouse if given.
    """
    gold.require_no_pending_load(lake)
    star = source or lake.star_for_update()
    table = lake.fact_trips
    duplicates = Lookup(
        facts.find_duplicate_trips(star),
        ["trip_id"],
        salts=1,
        dates=F.collect_set(table.partition_name()),
    )
    dates = duplicates.measures["dates"]
    if source:
        table.replace(duplicates.join(star.fact, "left_anti", columns=[]))
    elif dates:
        table.replace(
            duplicates.join(
                star.fact.where(table.within(dates)), "left_anti", columns=[]
            )
        )
    return duplicates.rows
