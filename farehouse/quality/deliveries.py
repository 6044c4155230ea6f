"""Data quality checks for downloaded files: column names, schemas and cast failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.casts import parse
from farehouse.functions.money import total
from farehouse.functions.names import canonical_name, canonical_name_of
from farehouse.operators import cleaning
from farehouse.operators.deliveries import (
    LANDED,
    cell_indices_by_type,
    classify_downloads,
    parse_records,
    with_ordered_cells,
)
from farehouse.operators.groups import share_within_group
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint, columnar_checkpoint


def find_missing_files(files_df: DataFrame) -> DataFrame:
    """Return the monthly files to retry because every download failed or is unreadable."""
    last_attempt = F.max(F.struct("fetched_at", "file_id", "http_status", "url"))
    return (
        classify_downloads(files_df)
        .where(F.col("year").isNotNull())
        .groupBy("file_name", "year", "month")
        .agg(
            F.count("*").alias("attempts"),
            *(
                last_attempt[name].alias(f"last_{name}")
                for name in ("fetched_at", "http_status", "url")
            ),
            F.bool_or(F.col("status") == LANDED).alias("is_landed"),
        )
        .where(~F.col("is_landed"))
        .drop("is_landed")
    )


def count_outcomes_by_file(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count each landed file's records by silver outcome: `kept` or the rejection reason."""
    landed_df = checkpoint(
        classify_downloads(files_df).where(F.col("status") == LANDED)
    )
    partitions_df = landed_df.select("file_id", "year", "month").toDF(
        "file_id", *cleaning.PARTITION_COLUMNS
    )
    joined_df = Lookup(partitions_df, ["file_id"]).join(records_df, "inner")
    trips_df = cleaning.standardize(
        columnar_checkpoint(parse_records(landed_df, joined_df)), ["file_id"]
    )
    return (
        cleaning.with_rejection_reasons(trips_df)
        .groupBy("file_id", F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(F.count("*").alias("records"))
        .withColumn("share", share_within_group("records", "file_id"))
    )


def compute_file_totals(downloads_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the landed record count, pickup time range and totals per classified download."""
    trips_df = cleaning.cast_columns(cleaning.rename_columns(records_df), ["file_id"])
    totals_df = trips_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        total("total_amount").alias("revenue"),
        total("airport_fee").alias("airport_fees"),
    )
    file_status_df = downloads_df.select("file_id", "file_name", "status")
    return file_status_df.join(totals_df, "file_id", "left").drop("file_id").fillna(0)


def _explode_named_fields(files_df: DataFrame) -> DataFrame:
    fields_df = files_df.select(
        "file_id", F.posexplode("fields").alias("index", "field")
    )
    return fields_df.where(F.col("field.name").isNotNull()).select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        F.col("field.name").alias("source_name"),
        canonical_name_of(F.col("field.name")).alias("column_name"),
        "field.dtype",
    )


def column_names(files_df: DataFrame) -> DataFrame:
    """Map each named field to its canonical name and flag name collisions within a file."""
    name_count = F.count("*").over(Window.partitionBy("file_id", "column_name"))
    return (
        _explode_named_fields(files_df)
        .drop("dtype")
        .withColumn("clash", name_count > 1)
    )


def find_schema_mismatches(files_df: DataFrame) -> DataFrame:
    """Return each file's differences from the meter record schema; matching files yield no rows."""
    expected_fields = [
        F.struct(
            F.lit(canonical_name(field.name)).alias("column_name"),
            F.lit(schemas.to_source_type_name(field.dataType)).alias("expected"),
        )
        for field in schemas.METER_RECORD
    ]
    expected_df = files_df.where(F.col("fields").isNotNull()).select(
        "file_id", F.inline(F.array(*expected_fields))
    )
    field_count = F.count("position")
    is_expected = F.count("expected") > 0
    is_required = F.col("column_name").isin(*schemas.REQUIRED_COLUMNS)
    type_mismatch = F.col("position").isNotNull() & ~F.col("dtype").eqNullSafe(
        F.col("expected")
    )
    checks = {
        "missing_required": (field_count == 0) & is_required,
        "missing_optional": (field_count == 0) & ~is_required,
        "unexpected": ~is_expected,
        "retyped": is_expected & F.bool_or(type_mismatch),
        "clash": field_count > 1,
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        _explode_named_fields(files_df)
        .join(expected_df, ["file_id", "column_name"], "full")
        .groupBy("file_id", "column_name")
        .agg(findings.alias("findings"))
        .select("file_id", "column_name", F.explode("findings").alias("finding"))
    )


def _is_castable(cell: Column, column_index: Column) -> Column:
    """Return whether `cell` can be cast to the type of the trip column at `column_index`."""
    cast_checks = (
        F.when(column_index.isin(indices), parse(cell, data_type).isNotNull())
        for data_type, indices in cell_indices_by_type().items()
    )
    return F.coalesce(*cast_checks)


def count_cast_failures(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the cast failure count and first failing value for each affected file and column.

    Each task pre-aggregates to one row per file and column, plus one per distinct failing value.
    """
    cell = F.col("cell")
    column_index = F.col("column")
    failed_value = F.col("lost")
    is_present = F.trim(cell) != ""
    counts_df = (
        with_ordered_cells(files_df, records_df)
        .select("file_id", "row_no", F.posexplode("cells").alias("column", "cell"))
        .withColumn(
            "lost", F.when(is_present & ~_is_castable(cell, column_index), cell)
        )
        .groupBy("file_id", column_index, failed_value)
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_present).alias("present"),
            F.min("row_no").alias("row_no"),
        )
    )
    failed_row_no = F.when(failed_value.isNotNull(), F.col("row_no"))
    column_name = F.get(F.lit(schemas.TYPED_TRIP.names), column_index).alias(
        "column_name"
    )
    return (
        counts_df.groupBy("file_id", column_name)
        .agg(
            F.sum("records").alias("records"),
            F.sum("present").alias("present"),
            F.sum(F.when(failed_value.isNotNull(), F.col("records"))).alias("failures"),
            F.min(failed_row_no).alias("first_row_no"),
            F.min_by(failed_value, failed_row_no).alias("first_value"),
        )
        .where(F.col("failures") > 0)
    )
