"""Helpers for running streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class MicroBatch:
    """The data and metadata of one micro-batch.

    After a restart, Spark replays the uncommitted batch with the same `number` and `rows`. Only the
    first batch of a run can be a replay, so later batches can skip idempotency checks.
    """

    rows: DataFrame
    number: int
    may_repeat: bool


def start(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream_df` to `write_batch`.

    `every` is the trigger interval, such as '5 minutes'. Without it, the query processes all
    available data and stops. The checkpoint is stored in the lakehouse because its batch ids are
    tied to those tables.
    """
    is_first_batch = True

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        write_batch(MicroBatch(batch_df, batch_id, is_first_batch))
        is_first_batch = False

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
