"""Daily, monthly and yearly demand trend reports for seasonal planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.functions.clock import DAYS_PER_WEEK
from farehouse.functions.measures import pickup_month, revenue, sums, trips
from farehouse.operators.dimensions import DATE
from farehouse.operators.groups import global_aggregate
from farehouse.operators.star import Star

# A date's baseline is the same weekday in this many prior weeks, provided enough of them had trips.
BASELINE_WEEKS = 8
MIN_BASELINE_SAMPLES = 4
HIGH_DEMAND_RATIO = 1.5
LOW_DEMAND_RATIO = 0.5


def _totals_by_date(star: Star) -> DataFrame:
    totals_df = star.fact.groupBy(DATE.id).agg(
        trips(), revenue(), *sums("trip_distance")
    )
    return star.label(totals_df, DATE, how="inner")


def _count_distinct_days() -> Column:
    return F.count_distinct("pickup_date").alias("days")


def seasonal_trends(star: Star) -> DataFrame:
    """Roll up trips and revenue by month, quarter and year, with a grand total."""
    grain = (
        F.when(F.grouping("year") == 1, "all")
        .when(F.grouping("quarter") == 1, "year")
        .when(F.grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    mean_distance = (F.sum("trip_distance") / F.sum("trips")).alias("mean_distance")
    return (
        _totals_by_date(star)
        .rollup("year", "quarter", "month")
        .agg(
            grain.alias("grain"),
            *sums("trips", "revenue"),
            _count_distinct_days(),
            mean_distance,
        )
        .select(
            "grain",
            "year",
            "quarter",
            "month",
            "trips",
            "days",
            "revenue",
            "mean_distance",
        )
    )


def weekday_trends(star: Star) -> DataFrame:
    """Return trips per day by quarter and weekday, indexed to the quarter's daily average."""
    quarter_window = Window.partitionBy("year", "quarter")
    weekday_mean = F.col("trips") / F.col("days")
    quarter_mean = F.sum("trips").over(quarter_window) / F.sum("days").over(
        quarter_window
    )
    return (
        _totals_by_date(star)
        .groupBy("year", "quarter", "day_of_week")
        .agg(*sums("trips"), _count_distinct_days(), *sums("revenue"))
        .withColumns(
            {
                "trips_per_day": weekday_mean,
                "weekday_index": weekday_mean / quarter_mean,
            }
        )
    )


def daily_series(star: Star) -> DataFrame:
    """Return daily totals with moving averages of trips and year-to-date revenue.

    Missing dates between the first and last trip are filled with zeros.
    """
    day = F.col("pickup_date")
    # An unpartitioned window is safe here because there is only one row per calendar date.
    date_window = Window.orderBy("pickup_date")
    date_range = F.sequence(
        day, F.coalesce(F.date_sub(F.lead(day).over(date_window), 1), day)
    )
    daily_df = (
        star.fact.groupBy("pickup_date")
        .agg(trips(), revenue())
        .select("trips", "revenue", date_range.alias("dates"))
        .select(
            "trips", "revenue", F.posexplode("dates").alias("days_later", "pickup_date")
        )
    )
    zero_filled_columns = [
        F.when(F.col("days_later") == 0, F.col(name)).otherwise(0).alias(name)
        for name in ("trips", "revenue")
    ]
    ytd_window = Window.partitionBy(F.year(day)).orderBy(day)
    return daily_df.select("pickup_date", *zero_filled_columns).withColumns(
        {
            "trips_mean_7": F.avg("trips").over(date_window.rowsBetween(-6, 0)),
            "trips_mean_28": F.avg("trips").over(date_window.rowsBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def zone_monthly_growth(star: Star) -> DataFrame:
    """Return month-over-month and year-over-year trip ratios per pickup zone.

    Comparison values are null if the earlier month has not been loaded.
    """
    monthly_df = star.fact.groupBy("pickup_location_id", pickup_month()).agg(trips())
    loaded_month = F.when(F.col("trips") > 0, F.col("pickup_month"))
    loaded_months = global_aggregate(monthly_df, F.collect_set(loaded_month))
    month_window = Window.partitionBy("pickup_location_id").orderBy(
        F.year("pickup_month") * 12 + F.month("pickup_month")
    )

    def lag_trips(lag_months: int) -> Column:
        is_loaded = F.array_contains(
            "loaded_months", F.add_months("pickup_month", -lag_months)
        )
        lagged_trips = F.sum("trips").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(is_loaded, F.coalesce(lagged_trips, F.lit(0)))

    return (
        monthly_df.withColumn("loaded_months", loaded_months)
        .withColumns({"previous_trips": lag_trips(1), "year_ago_trips": lag_trips(12)})
        .withColumns(
            {
                "month_ratio": F.try_divide("trips", "previous_trips"),
                "year_ratio": F.try_divide("trips", "year_ago_trips"),
            }
        )
        .drop("loaded_months")
    )


def find_demand_anomalies(star: Star) -> DataFrame:
    """Return dates whose trip count is far from the median for that weekday in prior weeks."""
    window = (
        Window.partitionBy(F.dayofweek("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-BASELINE_WEEKS * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    trip_count = F.col("trips")
    baseline = F.col("usual_trips")
    direction = F.when(trip_count >= HIGH_DEMAND_RATIO * baseline, "high").when(
        trip_count <= LOW_DEMAND_RATIO * baseline, "low"
    )
    return (
        star.fact.groupBy("pickup_date")
        .agg(trips())
        .withColumns(
            {
                "peers": F.count("*").over(window).cast("int"),
                "usual_trips": _rolling_median(trip_count, window),
            }
        )
        .withColumns({"demand_ratio": trip_count / baseline, "direction": direction})
        .where(
            (F.col("peers") >= MIN_BASELINE_SAMPLES) & F.col("direction").isNotNull()
        )
    )


def _rolling_median(column: Column, window: WindowSpec) -> Column:
    """Compute the median with `percentile`, as Spark's `median` does not support window frames."""
    return F.percentile(column, 0.5).over(window)
