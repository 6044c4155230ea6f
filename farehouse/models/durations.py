"""Trip duration prediction from features known at pickup."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arrays import constant_array
from farehouse.functions.clock import HOURS_PER_DAY, is_weekend
from farehouse.models.additive import CategoricalFeature, FeatureSpec
from farehouse.operators.dimensions import ROUTE, TIME
from farehouse.operators.lineage import checkpoint_with_metrics
from farehouse.operators.star import Star

# Knots of the distance spline, in miles.
DISTANCE_KNOTS = (1.0, 4.0)

# Distances are quantized to steps of about five percent.
STEPS_PER_LOG_UNIT = 20

# A coefficient backed by this many trips is shrunk by half, keeping rare zones near the average.
PRIOR_TRIPS = 4.0

# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 10.0

# Exponents are clamped to this magnitude so that exp() neither overflows nor underflows.
_MAX_EXPONENT = 700.0


def _build_feature_spec(known_zones: Sequence[int]) -> FeatureSpec:
    distance_bin = F.rint(
        F.log1p(F.greatest("trip_distance", F.lit(0.0))) * STEPS_PER_LOG_UNIT
    )
    log_miles = distance_bin / STEPS_PER_LOG_UNIT
    # Scale up the spline so that the penalty, meant for the categorical features, barely affects it.
    spline_basis = [
        10 * F.greatest(log_miles - math.log1p(knot), F.lit(0.0))
        for knot in (0.0, *DISTANCE_KNOTS)
    ]
    hour_levels = HOURS_PER_DAY + 1
    hour_or_unknown = F.coalesce("pickup_hour", F.lit(HOURS_PER_DAY))
    time_feature = CategoricalFeature(
        is_weekend("pickup_date").cast("int") * hour_levels + hour_or_unknown,
        2 * hour_levels,
    )
    # Unseen zones map to level 0, which has no training data and therefore a zero coefficient.
    zone_indices = (
        F.array_position(constant_array(known_zones, "bigint"), F.col(zone_col))
        for zone_col in ROUTE
    )
    zone_features = [
        CategoricalFeature(F.coalesce(index, F.lit(0)), len(known_zones) + 1)
        for index in zone_indices
    ]
    return FeatureSpec(spline_basis, [time_feature, *zone_features])


def fit_duration_model(train_df: DataFrame) -> Column:
    """Fit on trips with a `pickup_hour` column and return an expression for predicted minutes.

    Log duration is modelled as a distance spline plus effects for the hour (weekday or weekend)
    and the pickup and dropoff zones. Trips are pre-aggregated by feature values, which gives an
    equivalent least-squares problem on a table of bounded size.
    """
    zones_df = train_df.select(F.explode(F.array(*ROUTE))).dropna().distinct()
    feature_spec = _build_feature_spec(sorted(zone for (zone,) in zones_df.collect()))
    aggregated_df, metrics = checkpoint_with_metrics(
        train_df.where(F.col("trip_duration_minutes") > 0)
        .groupBy(*feature_spec.inputs())
        .agg(
            F.count("*").alias("trips"),
            F.avg(F.log("trip_duration_minutes")).alias("label"),
        ),
        trips=F.sum("trips"),
    )
    if not metrics["trips"]:
        return F.lit(DEFAULT_MINUTES)
    ridge = LinearRegression(
        weightCol="trips",
        regParam=PRIOR_TRIPS / metrics["trips"],
        standardization=False,
    )
    model = ridge.fit(feature_spec.with_features(aggregated_df))
    log_minutes = feature_spec.score(model.intercept, model.coefficients.toArray())
    max_exponent = F.lit(_MAX_EXPONENT)
    return F.exp(F.greatest(F.least(log_minutes, max_exponent), -max_exponent))


def predict_durations(star: Star, first_day: date) -> DataFrame:
    """Train on trips before `first_day` and predict durations for those on or after it."""
    trips = star.label(star.fact, TIME)
    predicted_minutes = fit_duration_model(
        trips.where(F.col("pickup_date") < first_day)
    )
    return trips.where(F.col("pickup_date") >= first_day).select(
        "trip_id",
        F.col("trip_duration_minutes").alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )
