"""SCD Type 2 trip history: every version with its validity period, for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.bloom import bloom_prefilter
from farehouse.operators.joins import Lookup
from farehouse.operators.keys import with_gapless_ids
from farehouse.operators.lineage import columnar_checkpoint
from farehouse.schemas import BIGINT, BOOLEAN, FACT_TRIPS, INT, TIMESTAMP, schema
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable

_VALIDITY_SCHEMA = schema(
    version_no=INT,
    update_id=BIGINT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)
TRIP_HISTORY_SCHEMA = schema(FACT_TRIPS[:1], _VALIDITY_SCHEMA, FACT_TRIPS[1:])

_VERSION_COLUMNS = ["update_id", "valid_from", *FACT_TRIPS.names]


def get_history_table(lake: Lakehouse) -> ParquetTable:
    """Return the trip history table maintained by `record_history`."""
    return lake.table("gold", "trip_history", TRIP_HISTORY_SCHEMA, "pickup_date")


def record_history(
    lake: Lakehouse, updates: DataFrame, fact: DataFrame | None = None
) -> None:
    """Add trips loaded since the last run and any unrecorded `updates` to the history table.

    Call this before applying the updates, while `fact` (by default the lakehouse's fact table) still
    holds the original rows. Updates may be out of order or duplicated. Only date partitions that
    contain a version of an updated trip are rewritten.
    """
    table = get_history_table(lake)
    fact = lake.fact_trips.read_for_update() if fact is None else fact
    history = table.read_for_update()
    journal = table.journal("loads")
    watermark_id = entry.details["last_trip_id"] if (entry := journal.last()) else None
    is_new = F.lit(True) if watermark_id is None else F.col("trip_id") > watermark_id
    (last_trip_id,) = fact.where(is_new).agg(F.max("trip_id")).first()
    new_trips = fact.where(is_new).join(history.where(is_new), "trip_id", "left_anti")
    new_trips = new_trips.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in _VALIDITY_SCHEMA}
    )

    existing_versions = columnar_checkpoint(
        bloom_prefilter(history, updates, ["trip_id"]).select(*_VERSION_COLUMNS)
    )
    new_versions = (
        updates.withColumnRenamed("revised_at", "valid_from")
        .select(*_VERSION_COLUMNS)
        .distinct()
    )
    new_versions = columnar_checkpoint(
        new_versions.join(existing_versions, ["trip_id", "update_id"], "left_anti")
    )
    updated_ids = Lookup(
        new_versions.select("trip_id").distinct(),
        ["trip_id"],
        salts=1,
        trips=F.count("*"),
    )
    if last_trip_id is None and not updated_ids.measures["trips"]:
        return

    existing_versions = updated_ids.join(existing_versions, "left_semi")
    dates = table.partitions_of(existing_versions)
    original_versions = updated_ids.join(new_trips, "left_semi").select(
        *_VERSION_COLUMNS
    )
    versions = existing_versions.unionByName(new_versions).unionByName(
        original_versions
    )
    initial_versions = new_trips.withColumns(
        {"version_no": F.lit(1), "is_current": F.lit(True)}
    )
    unchanged = updated_ids.join(
        table.read(dates).unionByName(initial_versions), "left_anti"
    )
    table.exchange(_with_validity_periods(versions).unionByName(unchanged), dates)
    if last_trip_id is not None:
        journal.finish(journal.begin(last_trip_id=last_trip_id))


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the fact table as of `timestamp`. `valid_from` is inclusive and `valid_to` exclusive."""
    as_of_ts = F.lit(timestamp.isoformat()).cast(TIMESTAMP)
    has_begun = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    has_not_ended = F.col("is_current") | (as_of_ts < F.col("valid_to"))
    return history.where(has_begun & has_not_ended).select(*FACT_TRIPS.names)


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    """Number each trip's versions and set `valid_to` to the next version's `valid_from`.

    Versions are numbered globally across sorted ranges to avoid skew: a window function would send
    all versions of a heavily updated trip to a single task.
    """
    numbered = with_gapless_ids(
        versions, "place", 0, ["trip_id", "valid_from", "update_id"]
    )
    first_positions = Lookup(
        numbered.groupBy("trip_id").agg(F.min("place").alias("first")), ["trip_id"]
    )
    next_versions = numbered.select(
        "trip_id",
        (F.col("place") - 1).alias("place"),
        F.col("valid_from").alias("valid_to"),
    )
    return first_positions.join(
        numbered.join(next_versions, ["trip_id", "place"], "left")
    ).select(
        *_VERSION_COLUMNS,
        "valid_to",
        (F.col("place") - F.col("first") + 1).cast("int").alias("version_no"),
        F.col("valid_to").isNull().alias("is_current"),
    )
