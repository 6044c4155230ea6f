"""Tests for model accuracy on held-out trips, data leakage and edge-case inputs."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farehouse import Star
from farehouse.models import (
    anomalies,
    cancellations,
    durations,
    forecast,
    rhythms,
    tariffs,
)
from farehouse.models.queries import FIRST_PREDICTED_DAY
from farehouse.operators.groups import TASK_ROWS_SETTING
from farehouse.plans.queries_sql import LABELLED_FACT_CTE
from farehouse.sources.snapshot import read_star
from tests.building import NOON, fact_trip, make_simple_star, values
from tests.comparing import run_sql

GRID_KEY_COLUMNS = ["pickup_location_id", "pickup_date", "pickup_hour"]


def read_labelled_trips(snapshot: str) -> pd.DataFrame:
    return run_sql(
        f"WITH {LABELLED_FACT_CTE} SELECT * FROM labelled", snapshot
    ).to_pandas()


def with_fact(star: Star, fact_df) -> Star:
    return Star(lambda name: fact_df if name == "fact_trips" else star.table(name))


def with_value_from_date(star: Star, start_date, column: str, value) -> Star:
    """Return `star` with its fact repartitioned and `column` set to `value` from `start_date`."""
    updated_col = F.when(F.col("pickup_date") >= start_date, value).otherwise(
        F.col(column)
    )
    return with_fact(star, star.fact.withColumn(column, updated_col).repartition(3))


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_tariffs_match_numpy_least_squares(spark, request, tables):
    snapshot = request.getfixturevalue(tables)
    actual = {
        row[0]: row[1:]
        for row in tariffs.fit_tariffs(read_star(spark, snapshot)).collect()
    }
    expected = {}
    for rate_code, trips in read_labelled_trips(snapshot).groupby("rate_code"):
        features = trips.assign(one=1)[
            ["one", "trip_distance", "trip_duration_minutes"]
        ]
        coefs, (rss,), *_ = np.linalg.lstsq(features, trips.fare_amount)
        expected[rate_code] = pytest.approx(
            (len(trips), *coefs, math.sqrt(rss / len(trips)))
        )
    assert actual == expected


@pytest.mark.parametrize(
    ("rides", "tariff"),
    [
        (
            [(1, 5), (2, 7), (3, 20), (9, 21)],
            pytest.approx((3.0, 2.5, 0.1, 0.0), abs=1e-6),
        ),
        ([(1, 5), (2, 7), (3, 20)], (None,) * 4),
        ([(0.1, 5), (0.1, 7), (0.1, 20), (0.1, 21)], (None,) * 4),
        ([(1, 3), (2, 6), (3, 9), (4, 12.000001)], (None,) * 4),
    ],
    ids=["exact", "too few", "one distance", "one speed"],
)
def test_tariff_is_fitted_only_with_enough_non_collinear_trips(spark, rides, tariff):
    trips = [
        fact_trip(
            i,
            trip_distance=x,
            trip_duration_minutes=y,
            fare_amount=3 + 2.5 * x + 0.1 * y,
        )
        for i, (x, y) in enumerate(rides)
    ]
    assert tariffs.fit_tariffs(make_simple_star(spark, trips)).first()[2:] == tariff


def test_duration_model_beats_constant_speed_baseline_without_leakage(spark, sample):
    star = read_star(spark, sample)
    trips = read_labelled_trips(sample).set_index("trip_id")
    train, holdout = (
        group for _, group in trips.groupby(trips.pickup_date >= FIRST_PREDICTED_DAY)
    )
    predictions_df = durations.predict_durations(star, FIRST_PREDICTED_DAY)
    minutes = predictions_df.toPandas().set_index("trip_id").predicted_minutes
    assert sorted(minutes.index) == sorted(holdout.index)

    baseline = (
        holdout.trip_distance
        * train.trip_duration_minutes.sum()
        / train.trip_distance.sum()
    )
    mae = [
        (pred - holdout.trip_duration_minutes).abs().mean()
        for pred in (minutes, baseline)
    ]
    assert mae[0] <= 0.7 * mae[1]

    masked_star = with_value_from_date(
        star, FIRST_PREDICTED_DAY, "trip_duration_minutes", 1.0
    )
    rerun_df = durations.predict_durations(masked_star, FIRST_PREDICTED_DAY)
    assert values(rerun_df, "trip_id", "predicted_minutes") == sorted(minutes.items())


def test_cancellation_model_has_high_auc_without_leakage(spark, sample):
    star = read_star(spark, sample)
    scored = cancellations.predict_cancellations(star, FIRST_PREDICTED_DAY).toPandas()
    negatives, positives = (
        p.to_numpy() for _, p in scored.groupby("is_cancellation").probability
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.9

    payment_id = star.table("dim_payment_type").first().payment_type_id
    masked_star = with_value_from_date(
        star, FIRST_PREDICTED_DAY, "payment_type_id", payment_id
    )
    rerun_df = cancellations.predict_cancellations(masked_star, FIRST_PREDICTED_DAY)
    original_scores = set(zip(scored.trip_id, scored.probability, strict=True))
    assert original_scores <= set(values(rerun_df, "trip_id", "probability"))


@pytest.mark.parametrize(
    "days_earlier", [0, 200, 400], ids=["some", "little", "no history"]
)
def test_edge_case_trips_get_valid_predictions(spark, odd, days_earlier):
    star = read_star(spark, odd)
    trips = read_labelled_trips(odd)
    split_date = FIRST_PREDICTED_DAY - timedelta(days_earlier)
    holdout = trips[trips.pickup_date >= split_date]
    minutes = values(durations.predict_durations(star, split_date), "predicted_minutes")
    probabilities = values(
        cancellations.predict_cancellations(star, split_date), "probability"
    )
    assert len(minutes) == len(holdout)
    assert all(0 < duration < math.inf for duration in minutes)
    assert len(probabilities) == holdout.is_cancellation.count()
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_constant_training_duration_gives_constant_prediction(spark):
    today = NOON.date()
    trips = [fact_trip(1, today - timedelta(1)), fact_trip(2, today, trip_distance=9.0)]
    predictions_df = durations.predict_durations(make_simple_star(spark, trips), today)
    assert values(predictions_df, "predicted_minutes") == pytest.approx(
        [10.0], rel=1e-3
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_backtest_covers_every_hour_of_last_week(spark, request, tables):
    snapshot = request.getfixturevalue(tables)
    trips = read_labelled_trips(snapshot)
    holdout_dates = [trips.pickup_date.max() - timedelta(lag) for lag in range(7)]
    counts = trips.groupby(GRID_KEY_COLUMNS).size().to_dict()
    zones = {zone for zone, day, _ in counts if day < min(holdout_dates)}
    expected = [
        (
            zone,
            day,
            hour,
            *(counts.get((zone, day - timedelta(lag), hour), 0) for lag in (0, 7)),
        )
        for zone in zones
        for day in holdout_dates
        for hour in range(24)
    ]
    actual = forecast.backtest_last_week(read_star(spark, snapshot)).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert all(0 <= row.forecast_trips < math.inf for row in actual)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    star = read_star(spark, sample)
    backtest_df = forecast.backtest_last_week(star)
    results = backtest_df.toPandas()
    predictions = results[["forecast_trips", "week_before_trips"]]
    squared_errors = (predictions.sub(results.actual_trips, axis=0) ** 2).sum()
    assert squared_errors.forecast_trips < 0.7 * squared_errors.week_before_trips

    holdout_df = star.fact.where(F.col("pickup_date") >= results.pickup_date.min())
    rerun_df = forecast.backtest_last_week(with_fact(star, star.fact.union(holdout_df)))
    assert values(rerun_df, *GRID_KEY_COLUMNS, "forecast_trips") == values(
        backtest_df, *GRID_KEY_COLUMNS, "forecast_trips"
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, tables, either_size):
    snapshot = request.getfixturevalue(tables)
    trips = read_labelled_trips(snapshot)
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_hour)
    counts = counts[counts.sum(axis=1) >= rhythms.MIN_TRIPS]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = rhythms.cluster_zones(read_star(spark, snapshot)).toPandas()
    actual = actual.set_index("pickup_location_id").sort_index()
    assert actual.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert all(
        label == zones.index.min() for label, zones in actual.groupby("cluster_id")
    )

    centroids = profiles.groupby(actual.cluster_id).mean()
    pairwise_sq_dists = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    sq_dist = (
        (profiles.to_numpy() - centroids.loc[actual.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    assert len(centroids) == 4
    assert list(actual.squared_distance) == pytest.approx(sq_dist)
    assert sq_dist == pytest.approx(pairwise_sq_dists.min(axis=1))
    assert sq_dist.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()


def test_few_distinct_hourly_profiles_get_one_cluster_each(spark, either_size):
    hours = {
        1: [8] * 20,
        2: [8] * 40,
        3: [8, 22, 23] * 10,
        4: [8, 22, 23] * 7,
        5: [3] * 19,
    }
    trips = [
        fact_trip(0, pickup_location_id=z, time_id=hour)
        for z in hours
        for hour in hours[z]
    ]
    clusters = rhythms.cluster_zones(make_simple_star(spark, trips))
    assert values(clusters, "pickup_location_id", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]


def test_flags_injected_anomalies_and_few_other_trips(spark, sample, either_size):
    star = read_star(spark, sample)
    trips = read_labelled_trips(sample)
    typical = trips[
        (trips.rate_code == "standard_rate") & trips.trip_distance.between(1.5, 2.5)
    ]
    routes = typical.groupby(["pickup_location_id", "dropoff_location_id"])
    busiest_route = max((group for _, group in routes), key=len)
    template_df = star.fact.where(
        F.col("trip_id") == int(busiest_route.trip_id.iloc[0])
    )
    anomaly_cases = {
        "fare": {"fare_amount": 45.0, "tip_amount": 0.0, "total_amount": 47.0},
        "duration": {"trip_duration_minutes": 200.0},
        "distance": {
            "trip_distance": 25.0,
            "trip_duration_minutes": 60.0,
            "fare_amount": 75.0,
        },
        "tip": {"tip_amount": 90.0, "total_amount": 101.0},
    }
    fact_df = star.fact
    for i, overrides in enumerate(anomaly_cases.values(), 1):
        overrides = {name: F.lit(value) for name, value in overrides.items()}
        fact_df = fact_df.union(
            template_df.withColumns(overrides | {"trip_id": F.lit(-i)})
        )

    scores = (
        anomalies.score_trips(with_fact(star, fact_df)).toPandas().set_index("trip_id")
    )
    injected = scores.loc[[-i for i in range(1, len(anomaly_cases) + 1)]]
    assert len(scores) == len(trips) + len(anomaly_cases)
    assert list(injected.main_reason) == list(anomaly_cases)
    assert injected.is_anomaly.all()
    assert scores.is_anomaly.mean() < 0.03


def test_edge_case_trips_get_finite_anomaly_scores(spark, odd):
    scores = values(anomalies.score_trips(read_star(spark, odd)), "score")
    assert len(scores) == len(read_labelled_trips(odd))
    assert all(0 <= score < math.inf for score in scores)


def test_flags_extreme_outlier_on_single_trip_route(spark, sample):
    star = read_star(spark, sample)
    outlier = {
        **dict.fromkeys(["trip_id", "pickup_location_id", "dropoff_location_id"], -1),
        "trip_distance": 99.0,
        "trip_duration_minutes": 1.0,
        "fare_amount": 0.5,
        "total_amount": 900.0,
    }
    outlier_df = star.fact.limit(1).withColumns(
        {name: F.lit(v) for name, v in outlier.items()}
    )
    scored_df = anomalies.score_trips(with_fact(star, star.fact.union(outlier_df)))
    trip = scored_df.where("trip_id = -1").first()
    assert trip.is_anomaly
    assert min(trip.distance_z, -trip.duration_z, -trip.fare_z, trip.charges_z) > 5


def test_clusters_are_independent_of_task_row_limit(spark, sample, setting):
    def compute_clusters() -> list[tuple]:
        clusters = rhythms.cluster_zones(read_star(spark, sample))
        return values(clusters, "pickup_location_id", "cluster_id")

    expected = compute_clusters()
    setting(TASK_ROWS_SETTING, 3)
    assert compute_clusters() == expected


def test_duration_model_learns_per_zone_effects_and_none_for_unseen_zone(spark):
    today = NOON.date()
    train = [
        fact_trip(
            0,
            today - timedelta(1),
            pickup_location_id=zone,
            trip_duration_minutes=minutes,
        )
        for zone, minutes in [(1, 5.0), (301, 20.0)] * 200
    ]
    holdout = [
        fact_trip(zone, today, pickup_location_id=zone) for zone in (1, 301, 601)
    ]
    predictions_df = durations.predict_durations(
        make_simple_star(spark, train + holdout), today
    )
    minutes = dict(values(predictions_df, "trip_id", "predicted_minutes"))
    assert minutes == pytest.approx({1: 5, 301: 20, 601: 10}, rel=0.05)
