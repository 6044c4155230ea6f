"""Named queries for the models. Each takes a SparkSession and a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import (
    anomalies,
    cancellations,
    durations,
    forecast,
    rhythms,
    tariffs,
)
from farehouse.sources.snapshot import read_star

# Default train/test cutoff: models train on trips before this date and predict the rest.
FIRST_PREDICTED_DAY = date(2018, 8, 1)


def fare_structure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code."""
    return tariffs.fit_tariffs(read_star(spark, data_dir))


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return predicted and actual minutes for trips on or after `first_day`."""
    return durations.predict_durations(read_star(spark, data_dir), first_day)


def cancellation_prediction(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return the cancellation probability and actual label for trips on or after `first_day`."""
    return cancellations.predict_cancellations(read_star(spark, data_dir), first_day)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the fact table's last week."""
    return forecast.backtest_last_week(read_star(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return rhythms.cluster_zones(read_star(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score relative to its peers, and the top contributing feature."""
    return anomalies.score_trips(read_star(spark, data_dir))
