"""Test reports that have no reference SQL against exact or brute-force results."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from farehouse.reports import queries, sketches
from tests import brute_force
from tests.building import fact_trip, make_simple_star, values


@pytest.fixture(params=["sample", "odd"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def read_fact_rows(snapshot: str) -> list[dict]:
    return pq.read_table(f"{snapshot}/fact_trips.parquet").to_pylist()


def get_route_key(trip: dict) -> tuple[int, int]:
    return trip["pickup_location_id"], trip["dropoff_location_id"]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, snapshot):
    exact_values = defaultdict(list)
    for trip in read_fact_rows(snapshot):
        for measure in sketches.MEASURES:
            exact_values[trip["pickup_location_id"], measure].append(trip[measure])
    estimates = queries.approx_zone_quantiles(spark, snapshot).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_values)
    for row in estimates:
        sorted_values = sorted(exact_values[row[:2]])
        assert row.trips == len(sorted_values)
        for name, q in sketches.QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * row.trips), 1)
            max_rank = min(math.ceil((q + 0.005) * row.trips), row.trips)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_routes_are_within_five_percent(spark, snapshot):
    routes_by_period = defaultdict(list)
    for trip in read_fact_rows(snapshot):
        day = trip["pickup_date"]
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": date(day.year, 1, 1),
        }
        for period in period_starts.items():
            routes_by_period[period].append(get_route_key(trip))
    estimates = queries.approx_distinct_routes(spark, snapshot).collect()
    assert sorted(row[:2] for row in estimates) == sorted(routes_by_period)
    for row in estimates:
        assert row.trips == len(routes_by_period[row[:2]])
        assert row.routes == pytest.approx(
            len(set(routes_by_period[row[:2]])), rel=0.05, abs=2
        )


def test_storing_route_sketches_preserves_other_dates(spark, lake):
    monday = date(2019, 1, 14)
    tuesday = date(2019, 1, 15)
    trips = [fact_trip(1, monday), fact_trip(2, tuesday)]
    sketches.store_route_sketches(lake, make_simple_star(spark, trips))
    updated_star = make_simple_star(
        spark, [*trips, fact_trip(3, tuesday, dropoff_location_id=9)]
    )
    table = sketches.store_route_sketches(lake, updated_star.between(tuesday, tuesday))
    assert values(
        sketches.estimate_distinct_routes(table.read()), "grain", "trips", "routes"
    ) == [
        ("day", 1, 1),
        ("day", 2, 2),
        ("month", 3, 2),
        ("year", 3, 2),
    ]


def test_monthly_flow_rank_matches_brute_force_pagerank(spark, snapshot):
    flows_by_month = defaultdict(Counter)
    for trip in read_fact_rows(snapshot):
        flows_by_month[trip["pickup_date"].replace(day=1)][get_route_key(trip)] += 1
    expected = {
        (month, zone): pytest.approx(metrics, rel=1e-8)
        for month, flows in flows_by_month.items()
        for zone, metrics in brute_force.pagerank(flows).items()
    }
    ranks = queries.zone_flow_rank(spark, snapshot).collect()
    assert len(ranks) == len(expected)
    assert {row[:2]: row[2:] for row in ranks} == expected


def test_travel_times_match_shortest_paths_over_median_durations(
    spark, odd, either_size
):
    durations = defaultdict(list)
    for trip in read_fact_rows(odd):
        rounded_seconds = math.floor(trip["trip_duration_minutes"] * 60 + 0.5)
        if rounded_seconds > 0 and len(set(get_route_key(trip))) == 2:
            durations[get_route_key(trip)].append(rounded_seconds)
    edges = {
        route: statistics.median_low(secs)
        for route, secs in durations.items()
        if len(secs) >= 3
    }
    actual = queries.zone_travel_times(spark, odd).collect()
    assert any(row.links > 1 for row in actual)
    assert sorted(actual) == sorted(
        (*k, *v) for k, v in brute_force.shortest_paths(edges).items()
    )
