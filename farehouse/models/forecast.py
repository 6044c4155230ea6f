"""Week-ahead forecast of hourly pickups per zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import DAYS_PER_WEEK, hours_of_day, is_weekend
from farehouse.functions.money import total
from farehouse.operators.lineage import checkpoint_with_metrics
from farehouse.operators.star import Star
from farehouse.reports.demand import hourly_trips

# The citywide level is the median of this many recent service dates, to resist outliers like storms.
LEVEL_DAYS = 21

# Half-life of the exponential decay that weights trips in the weekly seasonal profile.
HALF_LIFE_DAYS = 180

# Expected trip counts at which a zone's own profile and its prior carry equal weight.
PRIOR_TRIPS_PER_HOUR_OF_DAY = 4.0
PRIOR_TRIPS_PER_HOUR_OF_WEEK = 40.0

# Round forecasts for reproducibility: floating-point sums vary slightly between runs.
FORECAST_DECIMALS = 4

_ZONE = "pickup_location_id"
_ZONE_HOUR_KEY = [_ZONE, "pickup_date", "pickup_hour"]


def forecast_week(history: DataFrame, first_day: date) -> DataFrame:
    """Return hourly `forecast_trips` for each zone in `history` for the week from `first_day`.

    `history` holds past `trips` per zone, date and hour. Each date's citywide forecast is allocated
    by a weekly seasonal profile. The citywide profile, scaled to the zone, serves as the prior and
    is adjusted, with shrinkage, by the zone's own trips per hour of day and then per hour of week.
    """
    age_days = F.datediff(F.lit(first_day), "pickup_date")
    forecast_date = F.date_add(F.lit(first_day), F.pmod(-age_days, DAYS_PER_WEEK))
    weighted_counts = history.groupBy(
        _ZONE, forecast_date.alias("pickup_date"), "pickup_hour"
    ).agg(F.sum(F.col("trips") * F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("seen"))
    week_dates = F.sequence(
        F.lit(first_day), F.date_add(F.lit(first_day), DAYS_PER_WEEK - 1)
    )
    city_counts = weighted_counts.groupBy("pickup_date", "pickup_hour").agg(
        F.sum("seen").alias("city")
    )
    grid = (
        weighted_counts.select(_ZONE)
        .distinct()
        .withColumn("pickup_date", F.explode(week_dates))
        .withColumn("pickup_hour", F.explode(hours_of_day()))
        .join(weighted_counts, _ZONE_HOUR_KEY, "left")
        .join(city_counts, ["pickup_date", "pickup_hour"], "left")
        .fillna(0.0, ["seen", "city"])
    )

    def adjust_expected(prior_trips: float, *keys: Column | str) -> Column:
        window = Window.partitionBy(_ZONE, *keys)
        smoothed_ratio = (F.sum("seen").over(window) + prior_trips) / (
            F.sum("expected").over(window) + prior_trips
        )
        return F.col("expected") * smoothed_ratio

    zone_window = Window.partitionBy(_ZONE)
    by_hour_of_day = adjust_expected(
        PRIOR_TRIPS_PER_HOUR_OF_DAY, is_weekend("pickup_date"), "pickup_hour"
    )
    by_hour_of_week = adjust_expected(
        PRIOR_TRIPS_PER_HOUR_OF_WEEK, "pickup_date", "pickup_hour"
    )
    zone_share = F.try_divide(
        F.sum("seen").over(zone_window), F.sum("city").over(zone_window)
    )
    weekly_profile = (
        grid.withColumn("expected", F.col("city") * zone_share)
        .withColumn("expected", by_hour_of_day)
        .withColumn("expected", by_hour_of_week)
    )

    daily_totals = weekly_profile.groupBy("pickup_date").agg(
        F.sum("expected").alias("day_expected")
    )
    forecast = F.col("day_trips") * F.try_divide("expected", "day_expected")
    return (
        weekly_profile.join(daily_totals, "pickup_date")
        .join(_daily_levels(history, forecast_date), "pickup_date", "left")
        .select(
            *_ZONE_HOUR_KEY,
            F.round(F.coalesce(forecast, F.lit(0.0)), FORECAST_DECIMALS).alias(
                "forecast_trips"
            ),
        )
    )


def _daily_levels(history: DataFrame, forecast_date: Column) -> DataFrame:
    """Estimate citywide `day_trips` as the day-of-week mean scaled by the recent demand level."""
    daily_counts = history.groupBy("pickup_date").agg(F.sum("trips").alias("trips"))
    # An unpartitioned window is safe here because there is only one row per date.
    recency_rank = F.row_number().over(Window.orderBy(F.desc("pickup_date")))
    weekday_mean = F.avg("trips").over(Window.partitionBy(F.dayofweek("pickup_date")))
    recent_ratio = F.when(
        F.col("recency") <= LEVEL_DAYS, F.col("trips") / F.col("usual")
    )
    return (
        daily_counts.withColumn("recency", recency_rank)
        .withColumn("usual", weekday_mean)
        .withColumn(
            "day_trips",
            F.col("usual") * F.median(recent_ratio).over(Window.partitionBy()),
        )
        .groupBy(forecast_date.alias("pickup_date"))
        .agg(F.max("day_trips").alias("day_trips"))
    )


def backtest_last_week(star: Star) -> DataFrame:
    """Hold out the fact table's last seven days and return their forecasts alongside actuals."""
    counts, metrics = checkpoint_with_metrics(
        hourly_trips(star, _ZONE, "pickup_date", how="left"),
        last_day=F.max("pickup_date").cast("string"),
    )
    counts = counts.where(F.col("pickup_hour").isNotNull())
    # An empty fact table has no zones to forecast, so the fallback date is arbitrary.
    last_day = date.fromisoformat(metrics["last_day"] or "1970-01-01")
    first_day = last_day - timedelta(DAYS_PER_WEEK - 1)

    day, trips = F.col("pickup_date"), F.col("trips")
    is_holdout = day >= first_day
    aligned_date = F.when(is_holdout, day).otherwise(F.date_add(day, DAYS_PER_WEEK))
    actuals = (
        counts.where(day >= first_day - timedelta(DAYS_PER_WEEK))
        .groupBy(_ZONE, aligned_date.alias("pickup_date"), "pickup_hour")
        .agg(
            total(F.when(is_holdout, trips)).alias("actual_trips"),
            total(F.when(~is_holdout, trips)).alias("week_before_trips"),
        )
    )
    return (
        forecast_week(counts.where(~is_holdout), first_day)
        .join(actuals, _ZONE_HOUR_KEY, "left")
        .fillna(0, ["actual_trips", "week_before_trips"])
        .select(*_ZONE_HOUR_KEY, "actual_trips", "week_before_trips", "forecast_trips")
    )
