"""Named queries that run the streaming jobs.

Each takes a session and a snapshot folder, streams one snapshot table into a scratch lakehouse
until all available data is processed, and reads its result from the output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.casts import finite
from farehouse.functions.measures import revenue, trips
from farehouse.functions.money import total
from farehouse.operators.dimensions import DIMENSIONS
from farehouse.operators.facts import get_latest_updates
from farehouse.operators.joins import Lookup
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.snapshot import read_optional_table, read_table, stream_table
from farehouse.streaming import bronze, gold, silver, totals


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing stream and count files and records per status and month."""
    lake = Lakehouse.scratch(spark)
    files_df = read_table(spark, data_dir, "source_files")
    records_df = stream_table(spark, data_dir, "source_rows")
    bronze.land_records(lake, files_df, records_df).awaitTermination()
    landed_df = lake.landed_records.read().withColumn("status", F.lit("landed"))
    return (
        landed_df.unionByName(lake.rejected_records.read())
        .groupBy("status", "year", "month")
        .agg(F.count_distinct("file_id").alias("files"), F.count("*").alias("records"))
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate meter records and return their count and total distance per pickup date."""
    lake = Lakehouse.scratch(spark)
    bronze.deduplicate(
        lake, stream_table(spark, data_dir, "bronze_trips")
    ).awaitTermination()
    return (
        bronze.distinct_records_table(lake)
        .read()
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("records"),
            total(finite(F.col("trip_distance"))).alias("distance"),
        )
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and return the resulting trips."""
    lake = Lakehouse.scratch(spark)
    silver.refine(
        lake, stream_table(spark, data_dir, "bronze_trips")
    ).awaitTermination()
    return lake.silver_trips.read().select(*schemas.SILVER_TRIPS.names)


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into an empty star schema and aggregate by date, rate code and payment type."""
    lake = Lakehouse.scratch(spark)
    gold.grow_star(
        lake, stream_table(spark, data_dir, "silver_trips")
    ).awaitTermination()
    star = lake.star()
    enriched_df = star.label(star.fact.drop("pickup_date"), *DIMENSIONS)
    return (
        star.flag_airports(enriched_df, "pickup")
        .groupBy("pickup_date", "rate_code", "payment_type")
        .agg(
            trips(),
            F.count_distinct("trip_id").alias("trip_ids"),
            F.count_distinct("pickup_hour").alias("hours"),
            revenue(),
            F.count_if("pickup_is_airport").alias("airport_pickups"),
        )
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a copy of the fact table and return updated rows with their latest update id."""
    lake = Lakehouse.scratch(spark)
    lake.fact_trips.replace(read_optional_table(spark, data_dir, "fact_trips"))
    gold.apply_updates(
        lake, stream_table(spark, data_dir, "fact_updates")
    ).awaitTermination()
    latest_updates_df = get_latest_updates(lake.applied_updates.read()).select(
        "trip_id", "update_id"
    )
    return Lookup(latest_updates_df, ["trip_id"], salts=1).join(
        lake.fact_trips.read(), "inner"
    )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed trips into hourly demand and revenue per pickup zone."""
    return totals.HOURLY_DEMAND.read(
        _run_live_totals(spark, data_dir, totals.HOURLY_DEMAND)
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed revenue per rate code over 24-hour windows sliding every six hours."""
    return totals.SLIDING_REVENUE.read(
        _run_live_totals(spark, data_dir, totals.SLIDING_REVENUE)
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed trips into periods of continuous demand per pickup zone."""
    return totals.busy_spells(_run_live_totals(spark, data_dir, totals.BUSY_SLOTS))


def _run_live_totals(
    spark: SparkSession, data_dir: str, live: totals.LiveTotals
) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    live.start(lake, stream_table(spark, data_dir, "silver_trips")).awaitTermination()
    return lake
