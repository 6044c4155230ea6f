"""Simulations of failure scenarios that production must handle, run on copies of real tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.facts import filter_trips_after
from farehouse.plans import gold
from farehouse.session import run_concurrently
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import ParquetTable


def simulate_interrupted_load(lake: Lakehouse, silver: DataFrame) -> None:
    """Run an incremental load that is interrupted twice. Attempts share only persisted state.

    The first attempt stops after updating the dimensions. The second is the worst case: it writes
    only the latest date, so the fact table appears fully loaded. The third runs to completion.
    """
    load = gold.begin_or_resume_load(lake)
    gold.update_dimensions(lake, filter_trips_after(silver, load.start.last_date))

    load = gold.begin_or_resume_load(lake)
    trips = filter_trips_after(silver, load.start.last_date)
    (latest_date,) = trips.agg(F.max("pickup_date")).first()
    latest_trips = trips.where(F.col("pickup_date") == latest_date)
    gold.append_trips(lake, latest_trips, load.start.last_trip_id, load.last_trip_id)

    gold.load_new_dates(lake, silver)


def simulate_late_partitions(
    lake: Lakehouse, table_data: Mapping[ParquetTable, DataFrame]
) -> None:
    """Write and register tables whose last partition arrives after the initial registration."""

    def write_all_but_last_partition(table: ParquetTable) -> DataFrame | None:
        df = table_data[table]
        if not table.partition_by:
            table.replace(df)
            return None
        is_last_partition = table.within(sorted(table.partitions_of(df))[-1:])
        table.replace(df.where(~is_last_partition))
        return df.where(is_last_partition)

    deferred = run_concurrently(
        lake.spark,
        *(partial(write_all_but_last_partition, table) for table in table_data),
    )
    lake.register(*table_data)

    late_partitions = {
        table: df
        for table, df in zip(table_data, deferred, strict=True)
        if df is not None
    }
    run_concurrently(
        lake.spark,
        *(partial(table.replace, df) for table, df in late_partitions.items()),
    )
    lake.register(*late_partitions)
