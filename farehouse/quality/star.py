"""Data quality checks for the gold layer, including reconciliation against silver."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.checks import passes_all
from farehouse.functions.measures import pickup_month, revenue, trips
from farehouse.functions.money import total
from farehouse.operators.dimensions import (
    DIMENSIONS,
    PAYMENT_TYPE,
    RATE_CODE,
    ROUTE,
    TIME,
)
from farehouse.operators.facts import FACT_VALUES, get_latest_updates
from farehouse.operators.groups import global_aggregate
from farehouse.operators.joins import Lookup
from farehouse.operators.keys import largest_id
from farehouse.operators.multisets import compare_row_counts
from farehouse.operators.star import Star

# Columns used to match a silver trip to a fact row.
RECONCILIATION_COLUMNS = [
    "pickup_date",
    *ROUTE,
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

# Dimension table -> (primary key, natural key, foreign key columns in the fact table).
FOREIGN_KEYS = {
    **{dim.table: (dim.id, dim.member, [dim.id]) for dim in DIMENSIONS},
    "dim_location": ("location_id", "location_id", ROUTE),
}

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def reconcile_trips(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the trips found only in silver or only in the fact table, per pickup date.

    Rows are matched one-to-one. Row counts per date are computed first, so the row-level comparison
    only runs on dates present in both tables.
    """
    silver_count = F.col("in_left")
    fact_count = F.col("in_right")
    matched = F.col("matched")
    date_counts = compare_row_counts(
        silver.select("pickup_date"), fact.select("pickup_date")
    )
    date_lookup = Lookup(date_counts, ["pickup_date"])
    common_dates = date_lookup.part(
        (silver_count > 0) & (fact_count > 0), "pickup_date"
    )
    filtered_dfs = (
        common_dates.join(df.select(*RECONCILIATION_COLUMNS), "left_semi")
        for df in (silver, fact)
    )
    match_counts = (
        compare_row_counts(*filtered_dfs)
        .groupBy("pickup_date")
        .agg(F.sum(F.least(silver_count, fact_count)).alias("matched"))
    )
    status = (
        F.when(fact_count == 0, "not_loaded")
        .when(silver_count == 0, "not_in_silver")
        .when((silver_count == matched) & (fact_count == matched), "equal")
        .otherwise("different")
    )
    return (
        date_lookup.rows.join(match_counts, "pickup_date", "left")
        .fillna({"matched": 0})
        .select(
            "pickup_date",
            silver_count.alias("silver_rows"),
            fact_count.alias("fact_rows"),
            (silver_count - matched).alias("only_in_silver"),
            (fact_count - matched).alias("only_in_fact"),
            status.alias("status"),
        )
    )


def find_date_gaps(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Find date gaps in the fact table and count the silver data available to backfill them."""
    date_counts = compare_row_counts(
        fact.select("pickup_date"), silver.select("pickup_date")
    )
    is_loaded = F.col("in_left") > 0
    loaded_date = F.when(is_loaded, F.col("pickup_date"))
    # There is only one row per date at this point, so an unpartitioned window is cheap.
    preceding_window = Window.orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        date_counts.withColumn(
            "gap_start", F.date_add(F.max(loaded_date).over(preceding_window), 1)
        )
        .groupBy("gap_start")
        .agg(
            F.date_sub(F.max(loaded_date), 1).alias("gap_end"),
            F.datediff(F.max(loaded_date), "gap_start").cast("bigint").alias("days"),
            F.count_if(~is_loaded).alias("silver_days"),
            total(F.when(~is_loaded, F.col("in_right"))).alias("silver_rows"),
        )
        .where(F.col("days") > 0)
    )


def get_load_state(star: Star, silver: DataFrame) -> DataFrame:
    """Return each gold table's high-water marks and the silver row counts for its next load."""
    silver_counts = silver.groupBy("pickup_date").count()
    stats_dfs = []
    for name in ("fact_trips", *schemas.DIMENSION_TABLES):
        table = star.table(name)
        name_col = F.lit(name).alias("table_name")
        max_id = largest_id(table.columns[0]).alias("max_id")
        base_aggs = [name_col, F.count("*").alias("row_count"), max_id]
        if "pickup_date" not in table.columns:
            stats_dfs.append(table.agg(*base_aggs))
            continue
        last_date = F.max("pickup_date")
        is_skipped = F.coalesce(
            F.col("pickup_date") <= global_aggregate(table, last_date), F.lit(False)
        )
        silver_stats = silver_counts.withColumn("skipped", is_skipped).agg(
            name_col,
            total(F.when(~F.col("skipped"), F.col("count"))).alias("silver_after"),
            total(F.when(F.col("skipped"), F.col("count"))).alias("silver_skipped"),
        )
        stats_dfs += [table.agg(*base_aggs, last_date.alias("last_date")), silver_stats]
    metrics = ("row_count", "max_id", "last_date", "silver_after", "silver_skipped")
    return (
        _union_by_name(stats_dfs)
        .groupBy("table_name")
        .agg(*(F.max(name).alias(name) for name in metrics))
    )


def check_referential_integrity(star: Star) -> DataFrame:
    """Count nulls, orphans, and duplicate or conflicting dimension entries per foreign key.

    The fact table is scanned once and aggregated to a count per column and id before any join.
    """
    dimension_rows = _union_by_name(
        star.table(table).select(
            F.explode(F.array(*map(F.lit, fact_columns))).alias("fact_column"),
            F.col(primary_key).alias("id"),
            F.col(natural_key).cast("string").alias("member"),
            F.to_json(F.struct("*")).alias("row"),
        )
        for table, (primary_key, natural_key, fact_columns) in FOREIGN_KEYS.items()
    )
    dimension_violations = (
        dimension_rows.groupBy("fact_column", "member")
        .agg(F.count("*").alias("rows"), F.count_distinct("row").alias("variants"))
        .groupBy("fact_column")
        .agg(
            F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
            F.count_if(F.col("variants") > 1).alias("conflicting_members"),
        )
    )

    fk_columns = [
        column
        for _, _, fact_columns in FOREIGN_KEYS.values()
        for column in fact_columns
    ]
    unmatched_counts = (
        star.fact.unpivot([], fk_columns, "fact_column", "id")
        .groupBy("fact_column", "id")
        .count()
        .join(dimension_rows, ["fact_column", "id"], "left_anti")
        .groupBy("fact_column")
        .agg(
            F.sum(F.when(F.col("id").isNull(), F.col("count"))).alias("null_refs"),
            F.sum(F.when(F.col("id").isNotNull(), F.col("count"))).alias("orphan_refs"),
            F.count("id").alias("orphan_ids"),
        )
    )

    fk_columns_df = star.fact.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, fk_columns))).alias("fact_column")
    )
    metrics = (
        "null_refs",
        "orphan_refs",
        "orphan_ids",
        "repeated_rows",
        "conflicting_members",
    )
    return (
        _union_by_name([fk_columns_df, unmatched_counts, dimension_violations])
        .groupBy("fact_column")
        .agg(*(total(name).alias(name) for name in metrics))
    )


def summarize_violations(star: Star, silver: DataFrame) -> list[str]:
    """Format violations from `check_referential_integrity` and `reconcile_trips` for an alert."""
    integrity = check_referential_integrity(star)
    key_violations = integrity.unpivot(
        "fact_column", integrity.columns[1:], "fault", "count"
    ).where("count > 0")
    date_violations = (
        reconcile_trips(silver, star.fact)
        .where(F.col("status").isin("not_loaded", "different"))
        .groupBy("status")
        .agg(F.count("*"), F.min("pickup_date"))
    )
    return sorted(
        [
            f"{column}: {count} {violation}"
            for column, violation, count in key_violations.collect()
        ]
        + [
            f"pickup_date: {days} {status}, first {day}"
            for status, days, day in date_violations.collect()
        ]
    )


def audit_load(star: Star, after_trip_id: int) -> DataFrame:
    """Return daily `trips` and `revenue`, and audit the rows with ids above `after_trip_id`.

    `fresh_ids` counts the distinct ids of these new rows, and `linked` counts the new rows whose
    four dimension keys all resolve. After a correct load, both equal `trips` on every date written.
    """
    fact = star.fact
    for dimension in DIMENSIONS:
        dimension_ids = star.members(dimension).select(
            dimension.id, F.lit(True).alias(dimension.table)
        )
        fact = fact.join(dimension_ids, dimension.id, "left")
    is_new = F.col("trip_id") > after_trip_id
    has_valid_keys = passes_all(F.col(dimension.table) for dimension in DIMENSIONS)
    return fact.groupBy("pickup_date").agg(
        trips(),
        revenue(),
        F.count_distinct(F.when(is_new, F.col("trip_id"))).alias("fresh_ids"),
        F.count_if(is_new & has_valid_keys).alias("linked"),
    )


def preview_update_impact(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize how upserting `updates` would change existing trips, without writing anything.

    Returns one row per month and changed column, with the number of affected `trips`, the number
    whose value would be set to null (`erased`), and the `net_change` for amount columns.
    """
    latest_updates = get_latest_updates(updates).select("trip_id", *FACT_VALUES)
    latest_updates = latest_updates.withColumnsRenamed(
        {name: f"new_{name}" for name in FACT_VALUES}
    )

    def build_diff_sql(name: str) -> str:
        net_sql = (
            f"nvl(new_{name}, 0) - nvl({name}, 0)"
            if name in schemas.AMOUNTS.names
            else "NULL"
        )
        return (
            f"struct('{name}' AS column_name, {name} <=> new_{name} AS same, "
            f"new_{name} IS NULL AS erased, double({net_sql}) AS net)"
        )

    return (
        Lookup(latest_updates, ["trip_id"], salts=1)
        .join(fact, "inner")
        .select(
            pickup_month(),
            F.inline(F.array(*(F.expr(build_diff_sql(name)) for name in FACT_VALUES))),
        )
        .where(~F.col("same"))
        .groupBy("pickup_month", "column_name")
        .agg(
            trips(),
            F.count_if("erased").alias("erased"),
            F.sum("net").alias("net_change"),
        )
    )


def preview_trips(star: Star, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the trips with the lowest ids, with dimension labels."""
    first_trips = star.fact.orderBy("trip_id").limit(num_rows)
    first_trips = first_trips.withColumn(
        "position", F.row_number().over(Window.orderBy("trip_id"))
    )
    return star.label(first_trips, TIME, RATE_CODE, PAYMENT_TYPE).select(
        "position",
        "trip_id",
        "pickup_date",
        "pickup_hour",
        *ROUTE,
        "rate_code",
        "payment_type",
        "total_amount",
    )
