"""Named data quality and audit queries. Each takes a SparkSession and a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.quality import bronze, deliveries, drift, silver, star
from farehouse.sources.snapshot import (
    read_optional_table,
    read_star,
    read_table,
    read_tables,
)


def column_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source field to its canonical name and flag name collisions."""
    return deliveries.column_names(read_table(spark, data_dir, "source_files"))


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected columns, type mismatches and name collisions per source file."""
    return deliveries.find_schema_mismatches(
        read_table(spark, data_dir, "source_files")
    )


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per source file and column."""
    return deliveries.count_cast_failures(
        *read_tables(spark, data_dir, "source_files", "source_rows")
    )


def download_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List monthly files that never landed, with their attempt count and the last URL tried."""
    return deliveries.find_missing_files(read_table(spark, data_dir, "source_files"))


def landed_file_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's records by silver outcome: kept or the rejection reason."""
    return deliveries.count_outcomes_by_file(
        *read_tables(spark, data_dir, "source_files", "source_rows")
    )


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and count the bronze rows it would read."""
    return bronze.preview_run_requests(
        *read_tables(spark, data_dir, "run_requests", "bronze_trips")
    )


def partition_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, early and incorrectly partitioned records in each bronze partition."""
    return bronze.audit_month_partitions(read_table(spark, data_dir, "bronze_trips"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column in each bronze partition."""
    return bronze.profile_columns(read_table(spark, data_dir, "bronze_trips"))


def bronze_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's month-over-month distribution drift in bronze."""
    return drift.compute_monthly_drift(read_table(spark, data_dir, "bronze_trips"))


def bronze_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips that meters reported more than once."""
    return bronze.find_resent_trips(read_table(spark, data_dir, "bronze_trips"))


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refunded charges by date. Silver still counts these as revenue."""
    return bronze.match_reversals(read_table(spark, data_dir, "bronze_trips"))


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges, per partition and vendor."""
    return bronze.audit_fare_totals(read_table(spark, data_dir, "bronze_trips"))


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the silver job, per bronze partition."""
    return silver.count_rows_by_stage(read_table(spark, data_dir, "bronze_trips"))


def silver_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate trip with its fare bound and the result of every plausibility rule."""
    return silver.evaluate_rules(read_table(spark, data_dir, "bronze_trips"))


def silver_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips per month and plausibility rule."""
    return silver.count_rejects_by_rule(read_table(spark, data_dir, "bronze_trips"))


def silver_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bronze partition's revenue by outcome: kept or the rejection reason."""
    return silver.build_revenue_bridge(read_table(spark, data_dir, "bronze_trips"))


def zone_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper fare bound that the silver job applies to each zone and month."""
    return silver.compute_fare_bounds(read_table(spark, data_dir, "bronze_trips"))


def iterated_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare bound per zone and month after iterative outlier removal converges."""
    return silver.compute_converged_fare_bounds(
        read_table(spark, data_dir, "bronze_trips")
    )


def silver_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize date coverage for each month in silver."""
    return silver.summarize_silver_coverage(read_table(spark, data_dir, "silver_trips"))


def airport_fee_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups and dropoffs that determine each zone's airport flag."""
    return silver.audit_airport_flags(read_table(spark, data_dir, "silver_trips"))


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the fact table at trip level and summarize the results by date."""
    return star.reconcile_trips(
        *read_tables(spark, data_dir, "silver_trips", "fact_trips")
    )


def fact_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the fact table and report their coverage in silver."""
    return star.find_date_gaps(
        *read_tables(spark, data_dir, "fact_trips", "silver_trips")
    )


def gold_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold table's row count, max ID and latest date; missing tables count as empty."""
    silver_df = read_optional_table(spark, data_dir, "silver_trips")
    return star.get_load_state(read_star(spark, data_dir, missing_ok=True), silver_df)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys, duplicate dimension rows and conflicting members."""
    return star.check_referential_integrity(read_star(spark, data_dir))


def fact_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact values that pending updates would change, per month and column."""
    return star.preview_update_impact(
        *read_tables(spark, data_dir, "fact_trips", "fact_updates")
    )


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five trips with the lowest IDs, including their dimension labels."""
    return star.preview_trips(read_star(spark, data_dir))
