"""Tariff estimation for each rate code from observed fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.dimensions import RATE_CODE
from farehouse.operators.star import Star

MIN_TRIPS = 4

# Above this squared correlation, miles and minutes are treated as collinear.
MAX_SQUARED_CORRELATION = 0.999999


def fit_tariffs(star: Star) -> DataFrame:
    """Fit the base fare, price per mile and price per minute of each rate code by least squares.

    Two predictors allow a closed-form solution from means and covariances, so one aggregation fits
    all rate codes. Estimates are null where there are too few trips or the fit is underdetermined.
    """
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    fare = "fare_amount"
    num_trips = F.count("*")
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = F.try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes, determinant
    )
    # Use the fully expanded form, which is less sensitive to rounding error in the two prices.
    mean_squared_error = (
        F.var_pop(fare)
        - 2 * (per_mile * cov_miles_fare + per_minute * cov_minutes_fare)
        + per_mile * (per_mile * var_miles + 2 * per_minute * cov_miles_minutes)
        + per_minute * per_minute * var_minutes
    )
    estimates = {
        "base_fare": F.avg(fare)
        - per_mile * F.avg(miles)
        - per_minute * F.avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(mean_squared_error, F.lit(0.0))),
    }
    is_identifiable = (
        (num_trips >= MIN_TRIPS)
        & (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (
            cov_miles_minutes * cov_miles_minutes
            <= MAX_SQUARED_CORRELATION * var_miles * var_minutes
        )
    )
    return (
        star.label(star.fact, RATE_CODE, how="inner")
        .groupBy("rate_code")
        .agg(
            num_trips.alias("trips"),
            *(
                F.when(is_identifiable, estimate).alias(name)
                for name, estimate in estimates.items()
            ),
        )
    )
