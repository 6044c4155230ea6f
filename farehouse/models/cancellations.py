"""Trip cancellation probability model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import HOURS_PER_DAY
from farehouse.models.additive import CategoricalFeature, FeatureSpec
from farehouse.operators.dimensions import PAYMENT_TYPE, TIME
from farehouse.operators.lineage import checkpoint_with_metrics
from farehouse.operators.star import Star

HOURS_PER_PERIOD = 3

# L2 regularization strength for each coefficient, independent of the number of trips.
PRIOR_PRECISION = 1.0


def _build_feature_spec() -> FeatureSpec:
    num_periods = HOURS_PER_DAY // HOURS_PER_PERIOD
    period_or_unknown = F.coalesce(
        F.floor(F.col("pickup_hour") / HOURS_PER_PERIOD), F.lit(num_periods)
    )
    is_same_zone = F.col("pickup_location_id") == F.col("dropoff_location_id")
    return FeatureSpec(
        numbers=[is_same_zone.cast("double")],
        categories=[
            CategoricalFeature.log_bands(
                F.col("trip_distance"), smallest=0.1, levels=14, ratio=1.5
            ),
            CategoricalFeature.log_bands(
                F.col("trip_duration_minutes"), smallest=1.5, levels=10, ratio=1.5
            ),
            CategoricalFeature.log_bands(
                F.col("fare_amount"), smallest=3.0, levels=10, ratio=1.5
            ),
            CategoricalFeature(period_or_unknown, num_periods + 1),
        ],
    )


def fit_cancellation_model(train_df: DataFrame) -> Column:
    """Fit on trips with `is_cancellation` and `pickup_hour`, and return a probability expression.

    The model is a logistic regression on binned features. Trips are pre-aggregated by feature
    values, so they are scanned once and the solver iterates over a table of bounded size.
    """
    feature_spec = _build_feature_spec()
    aggregated_df, metrics = checkpoint_with_metrics(
        train_df.groupBy(*feature_spec.inputs()).agg(
            F.count("*").alias("trips"),
            F.count_if("is_cancellation").alias("cancelled"),
        ),
        trips=F.sum("trips"),
        cancelled=F.sum("cancelled"),
    )
    num_trips = metrics["trips"] or 0
    num_cancelled = metrics["cancelled"] or 0
    if num_cancelled in (0, num_trips):
        return F.lit((num_cancelled + 1) / (num_trips + 2))
    fisher_information = num_cancelled * (num_trips - num_cancelled) / num_trips
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trips",
        regParam=PRIOR_PRECISION / fisher_information,
        tol=1e-3,
    )
    rates_df = aggregated_df.withColumn("label", F.col("cancelled") / F.col("trips"))
    model = regression.fit(feature_spec.with_features(rates_df))
    return 1 / (
        1 + F.exp(-feature_spec.score(model.intercept, model.coefficients.toArray()))
    )


def predict_cancellations(star: Star, first_day: date) -> DataFrame:
    """Train on labelled trips before `first_day` and score those on or after it."""
    trips = star.label(star.label(star.fact, PAYMENT_TYPE, how="inner"), TIME)
    probability = fit_cancellation_model(trips.where(F.col("pickup_date") < first_day))
    return trips.where(F.col("pickup_date") >= first_day).select(
        "trip_id", "is_cancellation", probability.alias("probability")
    )
