"""Streaming jobs for the gold star schema: appending new trips and upserting corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.plans import corrections, gold
from farehouse.sources.lakehouse import Lakehouse
from farehouse.streaming.runner import MicroBatch, start


def grow_star(
    lake: Lakehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append streamed silver trips to the star schema, including late arrivals. Ids are stable.

    Each batch records the last trip id in the journal before writing. On replay, rows above that
    id are known to come from the previous attempt, so only the remaining trips are appended.
    """
    gold.require_no_pending_load(lake, [gold.LOADS])
    journal = lake.fact_trips.journal(gold.STREAMED_LOADS)
    last_trip_id = gold.read_watermark(lake).last_trip_id

    def write_batch(batch: MicroBatch) -> None:
        nonlocal last_trip_id
        entry = journal.last() if batch.may_repeat else None
        if entry is None or entry.details["batch"] != batch.number:
            entry = journal.begin(batch=batch.number, last_trip_id=last_trip_id)
        if not entry.finished:
            start_watermark = entry.details["last_trip_id"]
            last_trip_id = gold.append_trips(
                lake, batch.rows, start_watermark, last_trip_id
            ).last_trip_id
            journal.finish(entry)

    return start(lake, "gold", silver, write_batch, every)


def apply_updates(
    lake: Lakehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of trip corrections. An older version never overwrites a newer one."""

    def write_batch(batch: MicroBatch) -> None:
        corrections.apply_updates(lake, batch.rows)

    return start(lake, "updates", updates, write_batch, every)
