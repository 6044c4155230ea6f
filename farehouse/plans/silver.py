"""The silver job: clean monthly bronze partitions and overwrite the same months in silver."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions import clock
from farehouse.months import Month, in_month_range, in_month_partitions
from farehouse.operators import cleaning
from farehouse.operators.cleaning import PARTITION_COLUMNS, STAGES
from farehouse.operators.joins import Lookup
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    """Row counts for one month after each stage of the job."""

    month: Month
    rows_read: int = 0
    time_ordered: int = 0
    complete: int = 0
    in_month: int = 0
    kept: int = 0


def load_month(lake: Lakehouse, bronze_df: DataFrame, month: Month) -> StageCounts:
    """Overwrite one month of silver, reading only that partition of `bronze_df`."""
    return load_months(lake, bronze_df, [month])[0]


def load_months(
    lake: Lakehouse, bronze_df: DataFrame, months: Collection[Month] | None = None
) -> list[StageCounts]:
    """Overwrite `months` in silver, by default every month with a partition in `bronze_df`.

    Regardless of the number of months, bronze is scanned twice: once for counts and fare
    statistics, once for the trips. Trips are written without a shuffle because bronze is already
    partitioned by month. A month that no longer has any valid trips ends up empty.
    """
    if months is not None:
        bronze_df = bronze_df.where(in_month_partitions(months, *PARTITION_COLUMNS))
    trips = cleaning.standardize(bronze_df)
    zone_stats = cleaning.zone_statistics(trips)
    counts = _collect_counts_by_month(zone_stats)
    months = sorted(counts if months is None else set(months))
    if not months:
        return []

    cleaned_df = cleaning.silver_trips(
        trips.where(in_month_range(months, "pickup_datetime")), zone_stats
    )
    lake.silver_trips.replace(cleaned_df, [month.partition for month in months])

    stored_counts = count_stored_trips(lake, months)
    report = [
        StageCounts(month, **counts.get(month, {}), kept=stored_counts[month])
        for month in months
    ]
    for stage_counts in report:
        log.info("silver: %s", stage_counts)
    return report


def with_month_partitions(trips: DataFrame) -> DataFrame:
    """Add silver's `year` and `month` partition columns."""
    return trips.withColumns(
        {
            "year": clock.year_partition("pickup_date"),
            "month": clock.month_partition("pickup_date"),
        }
    )


def read_months(lake: Lakehouse, months: Collection[Month]) -> DataFrame:
    """Read the silver trips for `months`."""
    return lake.silver_trips.read_for_update([month.partition for month in months])


def count_stored_trips(lake: Lakehouse, months: Collection[Month]) -> dict[Month, int]:
    """Count the trips stored for `months`; raise if a partition holds trips from another month."""
    grouped = read_months(lake, months).groupBy(
        "year", "month", clock.month_start("pickup_date")
    )
    counts = dict.fromkeys(months, 0)
    for year, month, pickup_month, trip_count in grouped.count().collect():
        if (pickup_month.year, pickup_month.month) != (int(year), int(month)):
            raise ValueError(
                f"silver {year}/{month} holds {trip_count} trips of {pickup_month:%Y/%m}"
            )
        counts[Month(year, month)] = trip_count
    return counts


def quarantine(lake: Lakehouse, bronze_df: DataFrame) -> ParquetTable:
    """Store the rows of `bronze_df` that silver rejects, with all their raw columns and a `reason`.

    Every partition of `bronze_df`, malformed or not, is overwritten in the returned table.
    """
    data_schema = schemas.schema(
        bronze_df.drop(*PARTITION_COLUMNS).schema, reason=schemas.STRING
    )
    table = lake.table(
        "silver",
        "quarantine",
        schemas.schema(data_schema, schemas.BRONZE_PARTITION),
        *PARTITION_COLUMNS,
    )
    partitions = table.partitions_of(bronze_df) if table.exists() else ()
    table.replace(cleaning.rejected_records(bronze_df), partitions)
    return table


def _collect_counts_by_month(zone_stats: Lookup) -> dict[Month, dict[str, int]]:
    partition_counts_df = (
        zone_stats.rows.where(clock.is_valid_year_month(*map(F.col, PARTITION_COLUMNS)))
        .groupBy(*PARTITION_COLUMNS)
        .agg(*map(F.sum, STAGES))
    )
    return {
        Month(year, month): dict(zip(STAGES, counts, strict=True))
        for year, month, *counts in partition_counts_df.collect()
    }
