"""Fleet sizing reports based on the exact pickup and dropoff timestamps of silver trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import HOURS_PER_DAY, hour_start, minutes_into_hour
from farehouse.functions.measures import sums
from farehouse.operators.groups import get_task_row_limit
from farehouse.operators.joins import Lookup

_SECONDS_PER_DAY = HOURS_PER_DAY * 60 * 60


def _running_total(order: str, keys: Sequence[str]) -> Column:
    """Return the running sum of `change` per `keys`. Rows tied on `order` get the same total."""
    window = Window.partitionBy(*keys).orderBy(order)
    return F.sum("change").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _scan_whole(
    events: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Compute `peak` and `totals` in one shuffle. A single task sorts all events for a key."""
    return (
        events.withColumn("level", _running_total("at", keys))
        .groupBy(*keys)
        .agg(F.max("level").alias("peak"), *sums(*totals))
    )


def _running_peak_by_minute(
    events: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Compute `peak` and `totals` in three shuffles, using a skew-tolerant two-level prefix sum.

    Events are aggregated by timestamp and scanned within each minute, then a second scan combines
    the per-minute results. Even if a third of all trips share one key, each event sort is bounded
    by the number of distinct timestamps in one minute.
    """
    timestamp_totals = (
        events.groupBy(*keys, "at")
        .agg(*sums("change", *totals))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    minute_totals = _scan_whole(
        timestamp_totals, [*keys, "minute"], ["change", *totals]
    )
    preceding_total = _running_total("minute", keys) - F.col("change")
    return (
        minute_totals.withColumn("peak", preceding_total + F.col("peak"))
        .groupBy(*keys)
        .agg(F.max("peak").alias("peak"), *sums(*totals))
    )


def _running_peak(
    events: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str],
    skew_threshold: int = 0,
) -> DataFrame:
    """Compute `totals` and the `peak` running sum of `change`, ordered by `at`, per `keys`.

    All events for a key must fall within one day. Keys with at most `skew_threshold` events use a
    single window scan, and larger keys are bucketed by minute. Detecting skewed keys requires an
    extra pass to count the events.
    """
    if not skew_threshold:
        return _running_peak_by_minute(events, keys, totals)

    # Joining on a hash is null-safe. A collision only sends a small key down the per-minute path.
    key_hash = F.xxhash64(*keys).alias("key_hash")
    skewed_keys = events.groupBy(*keys).count().where(F.col("count") > skew_threshold)
    skew_lookup = Lookup(
        skewed_keys.select(key_hash), ["key_hash"], groups=F.count("*")
    )
    if not skew_lookup.measures["groups"]:
        return _scan_whole(events, keys, totals)

    hashed = events.select("*", key_hash)
    unskewed = skew_lookup.join(hashed, "left_anti")
    skewed = skew_lookup.join(hashed, "left_semi")
    return _scan_whole(unskewed, keys, totals).unionByName(
        _running_peak_by_minute(skewed, keys, totals)
    )


def _trip_to_events() -> Column:
    """Explode a trip into a pickup event (`change` = 1) and a dropoff event (`change` = -1)."""
    event_structs = [
        F.struct(
            F.col(f"{event_type}_location_id").alias("location_id"),
            F.col(f"{event_type}_datetime").alias("at"),
            F.lit(change).cast("bigint").alias("change"),
        )
        for event_type, change in (("pickup", 1), ("dropoff", -1))
    ]
    return F.inline(F.array(*event_structs))


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and total trip minutes for each clock hour."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    event_time = F.col("at")
    valid_trips = silver.where(pickup < dropoff)

    # Dropoff time is exclusive: a trip ending exactly on the hour is not active in that hour.
    trip_events = (
        valid_trips.select(_trip_to_events())
        .where((F.col("change") > 0) | (event_time > hour_start(event_time)))
        .select("at", "change")
    )

    # Emit a start event in each later hour a trip spans, so hours can be processed independently.
    one_hour = F.expr("INTERVAL 1 HOUR")
    last_active_time = dropoff - F.expr("INTERVAL 1 MICROSECOND")
    later_hours = F.sequence(F.col("first") + one_hour, "last", one_hour)
    carryover_events = (
        valid_trips.groupBy(
            hour_start(pickup).alias("first"),
            hour_start(last_active_time).alias("last"),
        )
        .agg(F.count("*").alias("change"))
        .where(F.col("first") < F.col("last"))
        .select(F.explode(later_hours).alias("at"), "change")
    )

    events = trip_events.unionByName(carryover_events).withColumns(
        {
            "hour_start": hour_start(event_time),
            "trips": F.greatest("change", F.lit(0)),
            "busy_minutes": F.col("change") * (60 - minutes_into_hour(event_time)),
        }
    )
    return _running_peak(events, ["hour_start"], ["trips", "busy_minutes"]).select(
        "hour_start", "trips", F.col("peak").alias("peak_concurrent"), "busy_minutes"
    )


def vehicle_need(silver: DataFrame) -> DataFrame:
    """Compute the cabs each zone needs at the start of each day, assuming none drives empty."""
    events = silver.select(_trip_to_events()).withColumns(
        {
            "service_date": F.to_date("at"),
            "departures": F.greatest("change", F.lit(0)),
            "arrivals": F.greatest(-F.col("change"), F.lit(0)),
        }
    )
    keys = ["location_id", "service_date"]
    totals = ["departures", "arrivals"]
    # Aggregating by timestamp saves few rows until a zone averages over one event per second.
    skew_threshold = min(_SECONDS_PER_DAY, get_task_row_limit(silver.sparkSession))
    return _running_peak(events, keys, totals, skew_threshold).select(
        *keys,
        *totals,
        (F.col("arrivals") - F.col("departures")).alias("net_inflow"),
        F.greatest("peak", F.lit(0)).alias("cabs_needed"),
    )
