"""Streaming aggregations over silver trips, materialized as tables.

These windowed aggregations have no watermark because late trips must not be dropped. State holds
one row per window and zone or rate code, so it grows with the time range, not the trip count. As
state is never evicted, it is kept off-heap in RocksDB unless the session sets another provider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse import schemas
from farehouse.functions.clock import month_start
from farehouse.functions.codes import is_cancellation
from farehouse.functions.measures import revenue, sums, trips
from farehouse.session import default_setting
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import replace_by_key
from farehouse.sources.tables import ParquetTable, create_empty_df, staged
from farehouse.streaming import runner

# A longer gap between consecutive pickups ends a zone's session (a "busy spell").
SESSION_GAP = "30 minutes"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveTotals:
    """A materialized streaming aggregation of trips, with one row per `time` and `keys`."""

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    time: str
    keys: Sequence[str]

    def start(
        self, lake: Lakehouse, silver: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start upserting aggregates. Each batch rewrites only the months that changed."""
        table = self._table(lake)

        def write_batch(batch: runner.MicroBatch) -> None:
            with staged(lake.spark, batch.rows) as updates_df:
                updates_df = updates_df.withColumn("month", month_start(self.time))
                replace_by_key(
                    table, updates_df.select("month", self.time, *self.keys), updates_df
                )

        with default_setting(
            silver.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return runner.start(
                lake, self.name, self.aggregate(silver), write_batch, every, "update"
            )

    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the current aggregates."""
        return self._table(lake).read().drop("month")

    def _table(self, lake: Lakehouse) -> ParquetTable:
        agg_schema = self.aggregate(
            create_empty_df(lake.spark, schemas.SILVER_TRIPS)
        ).schema
        return lake.table(
            "live", self.name, schemas.schema(agg_schema, month=schemas.DATE), "month"
        )


def _aggregate_hourly_demand(silver: DataFrame) -> DataFrame:
    hourly_df = silver.groupBy(
        "pickup_location_id", F.window("pickup_datetime", "1 hour")
    ).agg(
        trips(),
        F.sum("passenger_count").alias("passengers"),
        revenue(),
        F.count_if(is_cancellation(F.col("payment_type"))).alias("cancellations"),
    )
    return hourly_df.select(
        "pickup_location_id",
        F.col("window.start").alias("hour_start"),
        "trips",
        "passengers",
        "revenue",
        "cancellations",
    )


def _aggregate_sliding_revenue(silver: DataFrame) -> DataFrame:
    windowed_df = silver.groupBy(
        F.window("dropoff_datetime", "24 hours", "6 hours"), "rate_code"
    ).agg(
        trips(),
        revenue(),
        F.avg("fare_amount").alias("mean_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    return windowed_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "rate_code",
        "trips",
        "revenue",
        "mean_fare",
        "max_fare",
    )


def _aggregate_busy_slots(silver: DataFrame) -> DataFrame:
    slots_df = silver.groupBy(
        "pickup_location_id", F.window("pickup_datetime", SESSION_GAP)
    ).agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        trips(),
        revenue(),
    )
    return slots_df.withColumn("slot_start", F.col("window.start")).drop("window")


HOURLY_DEMAND = LiveTotals(
    "hourly_demand", _aggregate_hourly_demand, "hour_start", ["pickup_location_id"]
)
SLIDING_REVENUE = LiveTotals(
    "sliding_revenue", _aggregate_sliding_revenue, "window_start", ["rate_code"]
)
BUSY_SLOTS = LiveTotals(
    "busy_slots", _aggregate_busy_slots, "slot_start", ["pickup_location_id"]
)


def busy_spells(lake: Lakehouse) -> DataFrame:
    """Sessionize `BUSY_SLOTS` by pickup zone and return the sessions with at least two trips.

    A slot is a tumbling window of length `SESSION_GAP`, so its trips always share a session and
    only gaps between slots need checking. A late trip updates one slot, which may merge two
    sessions. Spark's session windows would instead shuffle all of a zone's trips to one task.
    """
    zone_window = Window.partitionBy("pickup_location_id").orderBy("slot_start")
    session_cutoff = F.lag("last_pickup").over(zone_window) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        BUSY_SLOTS.read(lake)
        .withColumn("after_pause", F.col("first_pickup") > session_cutoff)
        .withColumn("spell", F.count_if("after_pause").over(zone_window))
        .groupBy("pickup_location_id", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sums("trips", "revenue"),
        )
        .where(F.col("trips") > 1)
        .drop("spell")
    )
