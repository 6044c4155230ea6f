"""Load and maintenance jobs exposed as named queries.

Each query takes a Spark session and a snapshot directory. The job runs in a scratch lakehouse, on
its own copy of any table it modifies, and the result is read back from its output.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions import measures
from farehouse.functions.clock import partition_month_start, month_start
from farehouse.functions.money import total
from farehouse.months import VALID, Month, classify_requests, distinct_months
from farehouse.operators import cleaning, deliveries, dimensions, facts, rides
from farehouse.operators.dimensions import (
    DATE,
    PAYMENT_TYPE,
    RATE_CODE,
    ROUTE,
    TIME,
    Dimension,
)
from farehouse.operators.joins import Lookup
from farehouse.operators.keys import with_gapless_ids
from farehouse.operators.lineage import checkpoint
from farehouse.operators.star import Star
from farehouse.plans import (
    corrections,
    drills,
    gold,
    history,
    landing,
    runs,
    silver,
    summaries,
    withdrawals,
)
from farehouse.quality.silver import summarize_silver_coverage
from farehouse.quality.star import audit_load
from farehouse.session import run_concurrently
from farehouse.sources import catalog
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.snapshot import (
    read_optional_table,
    read_raw_bronze,
    read_star,
    read_table,
    read_tables,
)
from farehouse.sources.tables import ParquetTable


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads and return each file's status and bronze row count."""
    lake = Lakehouse.scratch(spark)
    landing.land_files(
        lake, *read_tables(spark, data_dir, "source_files", "source_rows")
    )
    row_counts = (
        lake.landed_records.read()
        .groupBy("file_id")
        .agg(F.count("*").alias("bronze_rows"))
    )
    downloads = lake.downloads.read().select(
        "file_id", "file_name", "status", "year", "month"
    )
    return downloads.join(row_counts, "file_id", "left").fillna({"bronze_rows": 0})


def source_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all known files into one typed table, regardless of file layout."""
    return deliveries.parse_records(
        *read_tables(spark, data_dir, "source_files", "source_rows")
    )


def bronze_trips_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with labels and time attributes, including those that silver rejects."""
    trips = cleaning.standardize(read_table(spark, data_dir, "bronze_trips"))
    return cleaning.with_labels(trips).select(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "rate_code",
        "payment_type",
        "tip_amount",
        "trip_duration_minutes",
        "pickup_hour",
        "pickup_date",
    )


def silver_month_load(
    spark: SparkSession,
    data_dir: str,
    year: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Load one bronze month into silver and return its trips."""
    lake = Lakehouse.scratch(spark)
    target_month = Month.requested(year, month)
    silver.load_month(
        lake, read_raw_bronze(spark, data_dir, [target_month]), target_month
    )
    return silver.read_months(lake, [target_month]).select(*schemas.SILVER_TRIPS.names)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze months into silver in one run and return totals per date and pickup zone."""
    lake = Lakehouse.scratch(spark)
    silver.load_months(lake, read_raw_bronze(spark, data_dir))
    return (
        lake.silver_trips.read()
        .groupBy("pickup_date", "pickup_location_id")
        .agg(
            measures.trips(),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("trip_duration_minutes").alias("minutes_sum"),
        )
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze records that silver rejects and return each with its rejection reason."""
    table = silver.quarantine(
        Lakehouse.scratch(spark), read_raw_bronze(spark, data_dir)
    )
    return cleaning.standardize(table.read(), keep=["reason"]).select(
        *cleaning.PARTITION_COLUMNS,
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "total_amount",
        "reason",
    )


def misfiled_trips_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver with misfiled records moved to the correct month and return monthly coverage."""
    lake = Lakehouse.scratch(spark)
    silver.load_months(lake, rides.refile(read_raw_bronze(spark, data_dir)))
    return summarize_silver_coverage(lake.silver_trips.read())


def settled_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver without resent duplicates or refunded charges and return monthly coverage."""
    lake = Lakehouse.scratch(spark)
    silver.load_months(lake, rides.settle(read_table(spark, data_dir, "bronze_trips")))
    return summarize_silver_coverage(lake.silver_trips.read())


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial gold load from silver and return all fact rows with dimension attributes."""
    lake = Lakehouse.scratch(spark)
    gold.load_new_dates(lake, read_table(spark, data_dir, "silver_trips"))
    star = lake.star()
    return star.flag_airports(
        _join_dimensions(star, star.fact), "pickup", "dropoff"
    ).select(
        *schemas.FACT_TRIPS.names,
        "pickup_hour",
        "rate_code",
        "payment_type",
        "day_of_week",
        "quarter",
        "is_cancellation",
        "pickup_is_airport",
        "dropoff_is_airport",
    )


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newer silver dates to the stored star and return the new rows with dimension attributes."""
    lake, _ = _copy_star_to_scratch(spark, data_dir)
    load_result = gold.load_new_dates(lake, read_table(spark, data_dir, "silver_trips"))
    star = lake.star()
    return _join_dimensions(star, load_result.rows_of(star.fact)).select(
        *schemas.FACT_TRIPS.names,
        "dim_pickup_date",
        "pickup_hour",
        "rate_code",
        "payment_type",
    )


def gold_reload_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all silver dates into the stored star and return a before/after comparison per date."""
    lake, star_before = _copy_star_to_scratch(spark, data_dir)
    load_result = gold.reload_dates(lake, read_table(spark, data_dir, "silver_trips"))
    counts_before = star_before.fact.groupBy("pickup_date").agg(
        F.count("*").alias("trips_before")
    )
    action = (
        F.when(F.col("fresh_ids") == 0, "kept")
        .when(F.col("trips_before") == 0, "added")
        .otherwise("replaced")
    )
    return (
        audit_load(lake.star(), load_result.after_trip_id)
        .join(counts_before, "pickup_date", "left")
        .fillna({"trips_before": 0})
        .withColumn("action", action)
        .select(
            "pickup_date",
            "action",
            "trips_before",
            "trips",
            "revenue",
            "fresh_ids",
            "linked",
        )
    )


def gold_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete an incremental load that is interrupted twice and return an audit per target date."""
    lake, star_before = _copy_star_to_scratch(spark, data_dir)
    drills.simulate_interrupted_load(lake, read_table(spark, data_dir, "silver_trips"))
    watermark = gold.Watermark.of(star_before.fact)
    star_after = lake.star()
    added_ids = (
        star_after.members(DATE)
        .join(star_before.members(DATE), DATE.id, "left_anti")
        .groupBy("pickup_date")
        .agg(F.count("*").alias("date_ids_added"))
    )
    return (
        facts.filter_trips_after(
            audit_load(star_after, watermark.last_trip_id), watermark.last_date
        )
        .join(added_ids, "pickup_date", "left")
        .fillna({"date_ids_added": 0})
        .withColumnRenamed("fresh_ids", "trip_ids")
        .select(
            "pickup_date", "trips", "trip_ids", "linked", "revenue", "date_ids_added"
        )
    )


def dim_date_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver dates into the date dimension and return its rows with an `is_new` flag."""
    return _merge_dimensions(spark, data_dir, DATE)[DATE]


def dim_lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver into the hour, rate code and payment type dimensions and return their union."""
    merged = _merge_dimensions(spark, data_dir, TIME, RATE_CODE, PAYMENT_TYPE)
    dimension_dfs = [
        df.select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.member).cast("string").alias("member"),
            F.col(dimension.id).alias("member_id"),
            *dimension.attributes,
            "is_new",
        )
        for dimension, df in merged.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dimension_dfs
    ).select("table_name", "member", "member_id", "is_cancellation", "is_new")


def dim_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after merging silver's zones and airport fees into it."""
    existing = read_optional_table(spark, data_dir, "dim_location")
    zones = checkpoint(
        dimensions.merge_zones(existing, read_table(spark, data_dir, "silver_trips"))
    )
    table = Lakehouse.scratch(spark).dimensions["dim_location"]
    table.replace(zones)
    return table.read().join(zones.select("location_id", "action"), "location_id")


def fact_trip_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless trip ids that the next incremental load would assign."""
    watermark = gold.Watermark.of(read_optional_table(spark, data_dir, "fact_trips"))
    trips = facts.filter_trips_after(
        read_table(spark, data_dir, "silver_trips"), watermark.last_date
    )
    sort_columns = facts.TRIP_ORDER
    numbered = with_gapless_ids(
        trips.select(*sort_columns), "trip_id", watermark.last_trip_id, sort_columns
    )
    return numbered.select("trip_id", *sort_columns)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending updates and return every resulting fact row with its `action`."""
    lake = Lakehouse.scratch(spark)
    lake.fact_trips.replace(read_optional_table(spark, data_dir, "fact_trips"))
    updates = read_table(spark, data_dir, "fact_updates")
    actions = Lookup(corrections.apply_updates(lake, updates), ["trip_id"], salts=1)
    fact = lake.fact_trips.read()
    affected_dates = lake.fact_trips.partitions_of(updates)
    is_affected = lake.fact_trips.within(affected_dates)
    affected = actions.join(fact.where(is_affected))
    unaffected = fact.where(~is_affected)
    return affected.unionByName(unaffected, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the stored trips and their updates and return every version with its validity period."""
    lake = Lakehouse.scratch(spark)
    updates = read_table(spark, data_dir, "fact_updates")
    history.record_history(
        lake, updates, read_optional_table(spark, data_dir, "fact_trips")
    )
    return history.get_history_table(lake).read()


def month_withdrawal(
    spark: SparkSession, data_dir: str, year: str = "2018", month: str = "09"
) -> DataFrame:
    """Withdraw and restore a month, reporting visible and withdrawn trips after each step."""
    target_month = Month(year, month)
    lake = Lakehouse.scratch(spark)
    tables = (lake.silver_trips, lake.fact_trips)
    snapshots = {
        table: read_optional_table(spark, data_dir, table.name) for table in tables
    }
    copy_jobs = (
        partial(table.replace, silver.with_month_partitions(df))
        for table, df in snapshots.items()
    )
    run_concurrently(spark, *copy_jobs)
    lake.register(*tables)

    def summarize_months(table: ParquetTable, stage: str) -> DataFrame:
        visible = spark.table(lake.sql_name(table.name)).groupBy(
            measures.pickup_month()
        )
        withdrawn = (
            withdrawals.get_withdrawn_table(lake, table)
            .read()
            .groupBy(measures.pickup_month())
        )
        return checkpoint(
            snapshots[table]
            .select(measures.pickup_month())
            .distinct()
            .join(
                visible.agg(measures.trips(), measures.revenue()),
                "pickup_month",
                "left",
            )
            .join(
                withdrawn.agg(F.count("*").alias("set_aside")), "pickup_month", "left"
            )
            .select(
                F.lit(stage).alias("stage"), F.lit(table.name).alias("table_name"), "*"
            )
        )

    reports = []
    for stage, step in (
        ("withdrawn", withdrawals.withdraw),
        ("restored", withdrawals.restore),
    ):
        step(lake, target_month)
        reports += run_concurrently(
            spark, *(partial(summarize_months, table, stage) for table in tables)
        )
    return reduce(DataFrame.union, reports).fillna(0)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, upsert pending updates and return refreshed totals per date and zone."""
    lake = Lakehouse.scratch(spark)
    lake.fact_trips.replace(read_optional_table(spark, data_dir, "fact_trips"))
    summaries.refresh(lake)
    corrections.apply_updates(lake, read_table(spark, data_dir, "fact_updates"))
    table = summaries.get_daily_zone_summary_table(lake)
    refreshed = summaries.refresh(lake)
    return (
        table.read()
        .withColumn("refreshed", table.within(refreshed))
        .drop("pickup_month")
    )


def star_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimension ids and return each trip's remapped keys and how many changed."""
    repaired = corrections.repair_keys(
        Lakehouse.scratch(spark), read_star(spark, data_dir)
    )
    return repaired.select("trip_id", *facts.DIMENSION_IDS, "ids_changed")


def fact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips that were loaded more than once and return the removed fact rows."""
    return corrections.remove_duplicates(
        Lakehouse.scratch(spark), read_star(spark, data_dir)
    )


def bronze_to_gold_month(
    spark: SparkSession,
    data_dir: str,
    year: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Run one month on the stored lakehouse and return totals for new gold rows via the catalog."""
    lake = Lakehouse.scratch(spark)
    target_month = Month.requested(year, month)
    existing_silver = silver.with_month_partitions(
        read_optional_table(spark, data_dir, "silver_trips")
    )
    run_concurrently(
        spark,
        partial(gold.import_star, lake, read_star(spark, data_dir, missing_ok=True)),
        partial(lake.silver_trips.replace, existing_silver),
    )
    bronze = read_raw_bronze(spark, data_dir, [target_month])
    report = runs.run_month(lake, target_month.year, target_month.month, bronze)
    star = lake.registered_star()
    return (
        star.label(report.gold.rows_of(star.fact), RATE_CODE, PAYMENT_TYPE)
        .groupBy(measures.pickup_month(), "rate_code", "payment_type")
        .agg(measures.trips(), measures.revenue(), F.sum("tip_amount").alias("tips"))
    )


def requested_months_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued run requests and return gold totals for each month with a valid request."""
    lake = Lakehouse.scratch(spark)
    requests = read_table(spark, data_dir, "run_requests")
    valid_requests = classify_requests(requests).where(F.col("status") == VALID)
    runs.process_run_requests(
        lake,
        requests,
        read_raw_bronze(spark, data_dir, distinct_months(valid_requests)),
    )
    request_counts = (
        valid_requests.groupBy("year", "month")
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "pickup_month", partition_month_start(F.col("year"), F.col("month"))
        )
    )
    monthly_totals = (
        lake.registered_star()
        .fact.groupBy(measures.pickup_month())
        .agg(
            measures.trips(),
            F.count_distinct("pickup_date").alias("days"),
            F.count_distinct("pickup_location_id").alias("zones"),
            measures.revenue(),
        )
    )
    return (
        request_counts.join(monthly_totals, "pickup_month", "left")
        .drop("pickup_month")
        .fillna(0)
    )


def source_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads through all three layers and return daily totals per rate code and payment type."""
    lake = Lakehouse.scratch(spark)
    runs.ingest(lake, *read_tables(spark, data_dir, "source_files", "source_rows"))
    star = lake.star()
    return (
        star.label(star.fact, RATE_CODE, PAYMENT_TYPE)
        .groupBy("pickup_date", "rate_code", "payment_type")
        .agg(
            measures.trips(),
            F.sum("trip_distance").alias("distance"),
            measures.revenue(),
            total("airport_fee").alias("airport_fees"),
        )
    )


def file_arrival_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads in batches by arrival month and return gold totals after each batch."""
    lake = Lakehouse.scratch(spark)
    arrival_month = month_start("fetched_at")
    files, records = read_tables(spark, data_dir, "source_files", "source_rows")
    reports = [_summarize_months_after_arrival(lake, None, 0)]
    for (batch_month,) in sorted(files.select(arrival_month).distinct().collect()):
        load_result = runs.ingest(
            lake, files.where(arrival_month <= batch_month), records
        ).gold
        reports.append(
            checkpoint(
                _summarize_months_after_arrival(
                    lake, batch_month, load_result.after_trip_id
                )
            )
        )
    return reduce(DataFrame.union, reports)


def _summarize_months_after_arrival(
    lake: Lakehouse, arrival_month: date | None, after_trip_id: int
) -> DataFrame:
    is_new_file = month_start("fetched_at") == arrival_month
    is_new_trip = F.col("trip_id") > after_trip_id
    monthly_totals = (
        silver.with_month_partitions(lake.fact_trips.read())
        .groupBy("year", "month")
        .agg(
            measures.trips(),
            measures.revenue(),
            F.count_if(is_new_trip).alias("fresh_ids"),
        )
    )
    return (
        lake.downloads.read()
        .where(F.col("status") == deliveries.LANDED)
        .groupBy("year", "month")
        .agg(F.count("*").alias("files"), F.count_if(is_new_file).alias("new_files"))
        .join(monthly_totals, ["year", "month"], "left")
        .select(F.lit(arrival_month).cast("date").alias("arrival_month"), "*")
        .fillna(0)
    )


def catalog_register_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register all layers with late-arriving partitions and return catalog row counts."""
    lake = Lakehouse.scratch(spark)
    table_data = {
        table: read_table(spark, data_dir, table.name) for table in lake.layer_tables
    }
    table_data[lake.silver_trips] = silver.with_month_partitions(
        table_data[lake.silver_trips]
    )
    drills.simulate_late_partitions(lake, table_data)
    return catalog.count_rows_by_partition(lake.database, *table_data)


def _copy_star_to_scratch(spark: SparkSession, data_dir: str) -> tuple[Lakehouse, Star]:
    """Copy the snapshot's star to a scratch lakehouse and return the lakehouse and the original star."""
    lake = Lakehouse.scratch(spark)
    star = read_star(spark, data_dir, missing_ok=True)
    gold.import_star(lake, star)
    return lake, star


def _join_dimensions(star: Star, fact_rows: DataFrame) -> DataFrame:
    dates = star.members(DATE).withColumnRenamed("pickup_date", "dim_pickup_date")
    return star.label(fact_rows, TIME, RATE_CODE, PAYMENT_TYPE).join(
        dates, DATE.id, "left"
    )


def _merge_dimensions(
    spark: SparkSession, data_dir: str, *wanted: Dimension
) -> dict[Dimension, DataFrame]:
    """Merge silver trips into the snapshot's dimensions and return the written rows with `is_new`."""
    lake = Lakehouse.scratch(spark)
    existing = {
        dimension: read_optional_table(spark, data_dir, dimension.table)
        for dimension in wanted
    }
    merged = dimensions.merge_dimension_members(
        existing, read_table(spark, data_dir, "silver_trips")
    )

    def write_dimension(dimension: Dimension) -> DataFrame:
        table = lake.dimensions[dimension.table]
        table.replace(merged[dimension])
        existing_ids = (
            existing[dimension]
            .select(dimension.id, F.lit(False).alias("is_new"))
            .distinct()
        )
        return (
            table.read()
            .join(existing_ids, dimension.id, "left")
            .fillna({"is_new": True})
        )

    dimension_dfs = run_concurrently(
        spark, *(partial(write_dimension, dimension) for dimension in wanted)
    )
    return dict(zip(wanted, dimension_dfs, strict=True))
