"""Tests for vehicle need per zone, covering both whole-day and per-minute scans."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from farehouse.operators.groups import TASK_ROWS_SETTING
from farehouse.operators.joins import BROADCAST_LIMIT_SETTING
from farehouse.reports import fleet, queries, queries_sql
from tests.building import NOON, make_df, make_silver_trip, values
from tests.comparing import assert_matches_sql


@pytest.fixture
def shuffle_keys(capsys, setting):
    """Return a function listing the partition keys of each shuffle in a plan, last shuffle first."""
    setting("spark.sql.adaptive.enabled", False)

    def get_shuffle_keys(df) -> list[list[str]]:
        df.explain()
        shuffles = re.findall(r"Exchange hashpartitioning(.*)", capsys.readouterr().out)
        return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]

    return get_shuffle_keys


def test_unskewed_days_are_shuffled_once(spark, sample, shuffle_keys):
    result_df = queries.zone_vehicle_need(spark, sample)
    assert shuffle_keys(result_df) == [["location_id", "service_date"]]


@pytest.mark.parametrize(
    "unknown", [{}, {"pickup_location_id": None}, {"pickup_datetime": None}]
)
def test_skewed_day_is_preaggregated_before_sorting(
    spark, setting, monkeypatch, unknown
):
    setting(TASK_ROWS_SETTING, 3)
    group_sizes, original_scan = [], fleet._scan_whole

    def spy_on_scan(events, keys, totals):
        group_sizes.extend(values(events.groupBy(*keys).count(), "count"))
        return original_scan(events, keys, totals)

    monkeypatch.setattr(fleet, "_scan_whole", spy_on_scan)
    trips = [make_silver_trip(**unknown)] * 50 + [
        make_silver_trip(NOON + timedelta(days=1))
    ] * 3
    fleet.vehicle_need(make_df(spark, "silver_trips", trips))
    assert sorted(group_sizes) == [1, 1, 3, 3]


@pytest.mark.parametrize("task_rows", [0, 1, 3, 1000])
def test_handles_ties_duplicates_and_nulls_at_any_task_size(spark, setting, task_rows):
    setting(TASK_ROWS_SETTING, task_rows)
    day = NOON.date()
    next_day = NOON.date() + timedelta(days=1)
    arrival = NOON + timedelta(minutes=10)
    microsecond = timedelta(microseconds=1)

    def make_trip(origin, destination, pickup=NOON, minutes=10, **overrides):
        zones = {"pickup_location_id": origin, "dropoff_location_id": destination}
        return make_silver_trip(pickup, minutes, **zones, **overrides)

    # Synthetic edge cases: duplicates, tied timestamps, a negative duration and nulls.
    trips = [
        *[make_trip(1, 2)] * 2,
        *[make_trip(2, 1, arrival)] * 3,
        make_trip(1, 3),
        make_trip(3, 3, arrival - microsecond, minutes=24 * 60),
        make_trip(4, 4, minutes=0),
        make_trip(5, 5, minutes=-5),
        *[make_trip(None, None)] * 2,
        *[make_trip(6, 6, pickup_datetime=None, dropoff_datetime=None)] * 2,
        make_trip(6, None, pickup_datetime=None, dropoff_datetime=None),
    ]
    result_df = fleet.vehicle_need(make_df(spark, "silver_trips", trips))
    assert values(result_df, *result_df.columns) == [
        (1, day, 3, 3, 0, 3),
        (2, day, 3, 2, -1, 1),
        (3, day, 1, 1, 0, 1),
        (3, next_day, 0, 1, 1, 0),
        (4, day, 1, 1, 0, 0),
        (5, day, 1, 1, 0, 0),
        (6, None, 3, 2, -1, 1),
        (None, day, 2, 2, 0, 2),
        (None, None, 0, 1, 1, 0),
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_mix_of_skewed_and_unskewed_days_matches_reference_sql(
    spark, sample, setting, broadcast_bytes
):
    setting(TASK_ROWS_SETTING, 3)
    setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    result_df = queries.zone_vehicle_need(spark, sample)
    assert_matches_sql(result_df, queries_sql.ZONE_VEHICLE_NEED, sample)


def test_empty_input_returns_no_rows(spark):
    assert fleet.vehicle_need(make_df(spark, "silver_trips", [])).count() == 0
