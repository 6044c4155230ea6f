"""The gold job: load silver trips into the five dimensions and the fact table.

Dimensions are always written before the fact table, so stored trips never have orphaned foreign
keys. Dimension updates are idempotent. Trips are shuffled once, into their date partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farehouse.months import Month
from farehouse.operators import dimensions
from farehouse.operators.dimensions import DIMENSIONS, Dimension
from farehouse.operators.facts import (
    FACT_VALUES,
    TRIP_ORDER,
    filter_trips_after,
    with_dimension_ids,
)
from farehouse.operators.joins import Lookup
from farehouse.operators.keys import largest_id, with_gapless_ids, with_unique_ids
from farehouse.operators.lineage import checkpoint_with_metrics, observe
from farehouse.operators.multisets import subtract_multiset
from farehouse.operators.star import Star
from farehouse.plans.silver import read_months
from farehouse.session import run_concurrently
from farehouse.sources.journal import JournalEntry
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import NULL_PARTITION, ParquetTable

log = logging.getLogger(__name__)

# Fact table journal names. Each entry records the highest trip id in use when the load started.
LOADS = "loads"
STREAMED_LOADS = "stream"


@dataclass(frozen=True)
class Watermark:
    """The high-water mark of the fact table."""

    last_date: date | None
    last_trip_id: int

    @classmethod
    def of(cls, fact: DataFrame) -> Watermark:
        """Compute the watermark from the maximum pickup date and trip id in `fact`."""
        return cls(*fact.agg(F.max("pickup_date"), largest_id("trip_id")).first())


@dataclass(frozen=True)
class Loaded:
    """A load result: `trips` rows dated `first_date` or later, with ids above `after_trip_id`."""

    trips: int
    first_date: date | None
    after_trip_id: int
    last_trip_id: int

    def rows_of(self, fact: DataFrame) -> DataFrame:
        """Return the rows written by this load, pruning earlier date partitions."""
        in_id_range = F.col("trip_id").between(
            self.after_trip_id + 1, self.last_trip_id
        )
        return fact.where((F.col("pickup_date") >= self.first_date) & in_id_range)


@dataclass(frozen=True)
class PendingLoad:
    """An unfinished incremental load, with its `start` watermark and the current `last_trip_id`."""

    entry: JournalEntry
    start: Watermark
    last_trip_id: int


def load_new_dates(
    lake: Lakehouse, silver: DataFrame, gapless_ids: bool = False
) -> Loaded:
    """Append the trips in `silver` dated after the watermark, or all trips on an initial load.

    Older trips are skipped, even for dates missing from the fact table. Use `reload_dates` to
    backfill them.
    """
    load = begin_or_resume_load(lake)
    trips = filter_trips_after(silver, load.start.last_date)
    result = append_trips(
        lake, trips, load.start.last_trip_id, load.last_trip_id, gapless_ids
    )
    lake.fact_trips.journal(LOADS).finish(load.entry)
    return result


def reload_dates(
    lake: Lakehouse,
    silver: DataFrame,
    also: Collection[str] = (),
    gapless_ids: bool = False,
) -> Loaded:
    """Overwrite the fact partition of every date in `silver`, regardless of the watermark.

    Reloaded trips get new ids. ISO dates in `also` that have no trips in `silver` are cleared.
    """
    require_no_pending_load(lake)
    after_trip_id = read_watermark(lake).last_trip_id
    facts = with_dimension_ids(silver, update_dimensions(lake, silver))
    facts, observation = _assign_trip_ids(lake, facts, after_trip_id, gapless_ids)
    lake.fact_trips.replace(facts, also, clustered=True)
    return _report_load_metrics(observation, after_trip_id)


def reload_months(
    lake: Lakehouse, months: Collection[Month], gapless_ids: bool = False
) -> Loaded:
    """Replace all fact rows for `months` with the lakehouse's silver trips for those months."""
    dates = [day for month in months for day in month.date_partitions]
    return reload_dates(lake, read_months(lake, months), dates, gapless_ids)


def import_star(lake: Lakehouse, star: Star) -> None:
    """Copy an existing star schema into the lakehouse, preserving ids and duplicate rows."""
    copy_jobs = (
        partial(table.replace, star.table(table.name)) for table in lake.gold_tables
    )
    run_concurrently(lake.spark, *copy_jobs)


def read_watermark(lake: Lakehouse) -> Watermark:
    """Return the watermark for the next load. Ids of deleted trips still count as used.

    The maximum id comes from the fact table's journal and the dates from its partition names, so
    only the latest non-empty partition is scanned.
    """
    table = lake.fact_trips
    table.recover()
    journal_max_id = table.largest_id()
    for day in sorted(table.partitions() - {NULL_PARTITION}, reverse=True):
        fact = table.read([day])
        higher_ids = fact.where(F.col("trip_id") > journal_max_id).select("trip_id")
        watermark = Watermark.of(
            fact.select("pickup_date").unionByName(higher_ids, allowMissingColumns=True)
        )
        if watermark.last_date:
            return Watermark(
                watermark.last_date, max(watermark.last_trip_id, journal_max_id)
            )
    return Watermark(None, journal_max_id)


def begin_or_resume_load(lake: Lakehouse) -> PendingLoad:
    """Begin an incremental load, or resume an interrupted one.

    An interrupted load may have written its latest date but not the earlier ones. The fact table's
    maximum date would then hide the gap, so the starting watermark is journaled before any write.
    """
    require_no_pending_load(lake, [STREAMED_LOADS])
    journal = lake.fact_trips.journal(LOADS)
    watermark = read_watermark(lake)
    entry = journal.unfinished() or journal.begin(
        last_date=watermark.last_date and watermark.last_date.isoformat(),
        last_trip_id=watermark.last_trip_id,
    )
    last_date = entry.details["last_date"]
    start = Watermark(
        last_date and date.fromisoformat(last_date), entry.details["last_trip_id"]
    )
    return PendingLoad(entry, start, watermark.last_trip_id)


def require_no_pending_load(
    lake: Lakehouse, journal_names: Collection[str] = (LOADS, STREAMED_LOADS)
) -> None:
    """Raise `RuntimeError` if an interrupted load has yet to be resumed.

    A resumed load treats all ids above its starting watermark as its own, so no other job may write
    trips until it finishes.
    """
    if any(lake.fact_trips.journal(name).unfinished() for name in journal_names):
        raise RuntimeError(
            "a load of the fact was stopped; run it again before changing trips"
        )


def append_trips(
    lake: Lakehouse,
    trips: DataFrame,
    watermark_id: int,
    last_trip_id: int,
    gapless_ids: bool = False,
) -> Loaded:
    """Append silver `trips` to the star schema, assigning ids above `last_trip_id`.

    Existing rows with ids above `watermark_id` come from a previous attempt at the same load. They
    are preserved and only the missing rows are appended. A date is reloaded if any trip already
    written for it has since been changed or deleted in silver.
    """
    table = lake.fact_trips
    facts = with_dimension_ids(trips, update_dimensions(lake, trips))
    if last_trip_id > watermark_id:
        facts = _reconcile_partial_write(
            table, facts.select(*FACT_VALUES), watermark_id
        )
    facts, observation = _assign_trip_ids(lake, facts, last_trip_id, gapless_ids)
    table.append(facts, clustered=True)
    return _report_load_metrics(observation, last_trip_id)


def _reconcile_partial_write(
    table: ParquetTable, facts: DataFrame, watermark_id: int
) -> DataFrame:
    """Roll back a previous attempt's rows in stale partitions and return the unwritten `facts`."""
    is_from_this_load = F.col("trip_id") > watermark_id
    dates = table.partitions_of(table.read().where(is_from_this_load))
    expected_rows = facts.where(table.within(dates))

    def read_written_rows() -> DataFrame:
        return table.read(dates).where(is_from_this_load).select(*FACT_VALUES)

    if stale_dates := table.partitions_of(
        subtract_multiset(read_written_rows(), expected_rows)
    ):
        table.replace(table.read(stale_dates).where(~is_from_this_load), stale_dates)
    return facts.where(~table.within(dates)).union(
        subtract_multiset(expected_rows, read_written_rows())
    )


def update_dimensions(lake: Lakehouse, trips: DataFrame) -> dict[Dimension, Lookup]:
    """Write new members and airport flags from `trips`, and return an id lookup per dimension."""
    jobs = (
        partial(update, lake, trips) for update in (_insert_new_members, _upsert_zones)
    )
    lookups, _ = run_concurrently(lake.spark, *jobs)
    return lookups


def _insert_new_members(lake: Lakehouse, trips: DataFrame) -> dict[Dimension, Lookup]:
    """Append new dimension members and return the surrogate key lookups.

    The dimensions and the fact table get their ids from one materialized result, so they always match.
    """
    tables = {dimension: lake.dimensions[dimension.table] for dimension in DIMENSIONS}
    existing = {
        dimension: table.read_for_update() for dimension, table in tables.items()
    }
    lookups = dimensions.assign_surrogate_keys(existing, trips)
    append_jobs = [
        partial(
            table.append,
            dimensions.get_new_dimension_rows(dimension, lookups[dimension]),
            clustered=True,
        )
        for dimension, table in tables.items()
        if table.name in lookups[dimension].measures["extended"]
    ]
    run_concurrently(lake.spark, *append_jobs)
    return lookups


def _upsert_zones(lake: Lakehouse, trips: DataFrame) -> None:
    table = lake.dimensions["dim_location"]
    zones, metrics = checkpoint_with_metrics(
        dimensions.merge_zones(table.read_for_update(), trips),
        changed=F.count_if((F.col("action") != "kept") | (F.col("stored_rows") > 1)),
    )
    if metrics["changed"]:
        table.replace(zones)


def _assign_trip_ids(
    lake: Lakehouse, facts: DataFrame, after_trip_id: int, gapless: bool
) -> tuple[DataFrame, Observation]:
    """Cluster `facts` by date and assign trip ids. Gapless ids require an extra write of the rows."""
    if gapless:
        sort_columns = dict.fromkeys(["pickup_date", *TRIP_ORDER, *FACT_VALUES])
        sort_columns = [name for name in sort_columns if name in facts.columns]
        facts = with_gapless_ids(
            facts.select(*sort_columns), "trip_id", after_trip_id, sort_columns
        )
    else:
        clustered = lake.fact_trips.cluster(facts.select(*FACT_VALUES))
        facts = with_unique_ids(clustered, "trip_id", after_trip_id)
    first_date = F.min("pickup_date").cast("string")
    return observe(
        facts, trips=F.count("*"), first_date=first_date, last_id=F.max("trip_id")
    )


def _report_load_metrics(observation: Observation, after_trip_id: int) -> Loaded:
    metrics = observation.get
    result = Loaded(0, None, after_trip_id, after_trip_id)
    if metrics["trips"]:
        first_date = date.fromisoformat(metrics["first_date"])
        result = Loaded(metrics["trips"], first_date, after_trip_id, metrics["last_id"])
    log.info("gold: %s", result)
    return result
