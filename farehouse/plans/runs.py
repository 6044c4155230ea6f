"""End-to-end entry points for a scheduler. A failed step stops the run, which can be retried."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.months import VALID, Month, classify_requests, distinct_months
from farehouse.operators.deliveries import LANDED
from farehouse.plans import gold, landing, silver
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import append_missing


@dataclass(frozen=True)
class RunReport:
    """Row counts for a run's monthly silver loads and its gold load."""

    silver: list[silver.StageCounts]
    gold: gold.Loaded


def load_silver(
    lake: Lakehouse, months: Collection[Month], bronze_df: DataFrame | None = None
) -> list[silver.StageCounts]:
    """Overwrite `months` in silver and register it. `bronze_df` defaults to the landed records."""
    with (
        landing.landed_trips(lake, months)
        if bronze_df is None
        else nullcontext(bronze_df)
    ) as df:
        counts = silver.load_months(lake, df, months)
    lake.register(lake.silver_trips)
    return counts


def run_month(
    lake: Lakehouse,
    year: str | None,
    month: str | None,
    bronze_df: DataFrame | None = None,
) -> RunReport:
    """Overwrite one month in silver, then append to gold all silver trips after its latest date.

    Empty or malformed parameters are rejected before anything is written. `bronze_df` defaults to
    the lakehouse's landed records. For a late-arriving or corrected month use `refresh_months`.
    """
    counts = load_silver(lake, [Month.requested(year, month)], bronze_df)
    gold_result = gold.load_new_dates(lake, lake.silver_trips.read())
    lake.register(*lake.gold_tables)
    return RunReport(counts, gold_result)


def refresh_months(
    lake: Lakehouse, months: Collection[Month], bronze_df: DataFrame | None = None
) -> RunReport:
    """Overwrite `months` in silver and gold, even if later months are already loaded."""
    counts = load_silver(lake, months, bronze_df)
    gold_result = gold.reload_months(lake, months)
    lake.register(*lake.gold_tables)
    if bronze_df is None:
        downloads_df = lake.downloads.read([month.partition for month in months])
        lake.loaded_files.replace(downloads_df.where(F.col("status") == LANDED))
    return RunReport(counts, gold_result)


def process_run_requests(
    lake: Lakehouse, requests_df: DataFrame, bronze_df: DataFrame | None = None
) -> RunReport:
    """Load the months of all valid run requests and record the others as rejected.

    A month's trips do not depend on when or how often it is loaded, so pending requests are
    batched into one pass over bronze.
    """
    requests_df = classify_requests(requests_df)
    is_valid = F.col("status") == VALID
    append_missing(lake.refused_requests, requests_df.where(~is_valid), ["run_id"])
    return refresh_months(lake, distinct_months(requests_df.where(is_valid)), bronze_df)


def ingest(lake: Lakehouse, files_df: DataFrame, records_df: DataFrame) -> RunReport:
    """Land downloaded files and refresh silver and gold for every month with a new file.

    Other months keep their trips, ids and corrections. A file is marked as loaded only once its
    month is written to gold, so retrying an interrupted run completes the pending months.
    """
    return _refresh_landed_months(lake, landing.land_files(lake, files_df, records_df))


def ingest_folder(lake: Lakehouse, folder: str) -> RunReport:
    """Ingest a folder of Parquet files. See `ingest`."""
    return _refresh_landed_months(lake, landing.land_folder(lake, folder))


def _refresh_landed_months(lake: Lakehouse, downloads_df: DataFrame) -> RunReport:
    lake.register(*(table for table in lake.landing_tables if table.exists()))
    landed_df = downloads_df.where(F.col("status") == LANDED)
    pending_months = distinct_months(
        landed_df.join(lake.loaded_files.read_for_update(), "file_id", "left_anti")
    )
    if pending_months:
        return refresh_months(lake, pending_months)
    last_trip_id = lake.fact_trips.largest_id()
    return RunReport([], gold.Loaded(0, None, last_trip_id, last_trip_id))
