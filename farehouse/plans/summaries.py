"""A small table of daily aggregates, so that dashboards can avoid scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.measures import pickup_month, revenue, trips
from farehouse.schemas import BIGINT, DATE, DOUBLE, schema
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable

DAILY_ZONE_SUMMARY_SCHEMA = schema(
    pickup_date=DATE,
    pickup_location_id=BIGINT,
    trips=BIGINT,
    passengers=BIGINT,
    distance=DOUBLE,
    revenue=DOUBLE,
    tips=DOUBLE,
    pickup_month=DATE,
)


def get_daily_zone_summary_table(lake: Lakehouse) -> ParquetTable:
    """Return the table that `refresh` maintains, with one row per date and pickup zone."""
    return lake.table("gold", "zone_days", DAILY_ZONE_SUMMARY_SCHEMA, "pickup_month")


def refresh(lake: Lakehouse) -> set[str]:
    """Re-aggregate the months whose fact files changed since the last refresh, and return them.

    Spark never reuses a file name, so path fingerprints detect every load, upsert and repair
    without those jobs reporting their changes. Fingerprints are committed last, so an interrupted
    refresh is redone on the next run.
    """
    fact_table = lake.fact_trips
    summary_table = get_daily_zone_summary_table(lake)
    fact_table.recover()
    files_by_month = fact_table.files().groupBy(pickup_month().cast("string"))
    fingerprints = dict(files_by_month.agg(F.bit_xor(F.xxhash64("path"))).collect())

    journal = summary_table.journal("refreshes")
    previous_fingerprints = (
        entry.details["fingerprints"] if (entry := journal.last()) else {}
    )
    stale_months = {
        month for month, _ in fingerprints.items() ^ previous_fingerprints.items()
    }
    if stale_months:
        changed_df = (
            fact_table.read()
            .select("*", pickup_month())
            .where(summary_table.within(stale_months))
        )
        summary_table.replace(_aggregate_by_date_and_zone(changed_df), stale_months)
        journal.finish(journal.begin(fingerprints=fingerprints))
    return stale_months


def _aggregate_by_date_and_zone(fact_df: DataFrame) -> DataFrame:
    return fact_df.groupBy("pickup_month", "pickup_date", "pickup_location_id").agg(
        trips(),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        revenue(),
        F.sum("tip_amount").alias("tips"),
    )
