"""Tests for the silver job: validation rule edge cases and monthly partition overwrites."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farehouse import Month, schemas
from farehouse.operators import cleaning, rides
from farehouse.plans import queries, silver
from farehouse.quality import queries as quality
from farehouse.quality.drift import compute_monthly_drift
from farehouse.quality.silver import build_revenue_bridge
from tests.building import (
    make_bronze_trip,
    data_files,
    make_df,
    make_silver_trip,
    values,
)

JANUARY = Month("2019", "01")
FEBRUARY = Month("2019", "02")
IN_FEBRUARY = datetime(2019, 2, 1)

# Overrides applied to a valid record, and the expected rejection reason (None if still valid).
EDGE_CASES = [
    ({"minutes": 0}, "time_order"),
    ({"tpep_dropoff_datetime": None}, "time_order"),
    ({"DOLocationID": None}, "missing_key"),
    ({"trip_distance": math.inf}, "missing_key"),
    ({"partition_1": "1"}, "wrong_month"),
    ({"partition_1": "02"}, "wrong_month"),
    ({"trip_distance": 0.0}, None),
    ({"trip_distance": 100.0}, None),
    ({"trip_distance": 100.01}, "distance"),
    ({"fare_amount": 0.0}, None),
    ({"fare_amount": math.nan}, "fare"),
    ({"tip_amount": -1.0}, "tip"),
    ({"tip_amount": -1.0, "payment_type": 2}, None),
    ({"total_amount": None}, "total"),
    ({"passenger_count": 6.9}, None),
    ({"passenger_count": 7.0}, "passengers"),
    ({"passenger_count": 0.0}, "passengers"),
    ({"passenger_count": 0.0, "payment_type": 3}, None),
    ({"passenger_count": math.nan, "payment_type": 3}, "passengers"),
    ({"payment_type": 4}, "payment"),
    ({"payment_type": None}, "payment"),
    ({"fare_amount": 500.0}, "fare_bound"),
    ({"PULocationID": 99}, "fare_bound"),
    ({"RatecodeID": 1.5}, "rate_code"),
    ({"RatecodeID": 6.0}, None),
    ({"minutes": 1}, None),
    ({"minutes": 240}, None),
    ({"minutes": 0.99}, "duration"),
    ({"minutes": 240.02}, "duration"),
    ({"minutes": 300, "tip_amount": None}, "tip"),
    ({"Airport_fee": math.nan, "VendorID": None}, None),
]


def make_bronze_df(spark, rows):
    return make_df(spark, "bronze_trips", rows)


def test_each_record_is_loaded_or_quarantined_with_first_failed_rule(
    spark, lake, either_size
):
    bronze_df = make_bronze_df(
        spark,
        [
            make_bronze_trip(**overrides, extra=i)
            for i, (overrides, _) in enumerate(EDGE_CASES)
        ],
    )
    silver.load_months(lake, bronze_df)
    quarantined_df = silver.quarantine(lake, bronze_df).read()
    expected = list(enumerate(reason for _, reason in EDGE_CASES))
    assert values(lake.silver_trips.read(), "extra") == [
        i for i, reason in expected if not reason
    ]
    assert values(quarantined_df, "extra", "reason") == [
        (i, reason) for i, reason in expected if reason
    ]
    assert set(quarantined_df.columns) == {*schemas.BRONZE_TRIPS.names, "reason"}


def test_sample_data_triggers_every_plausibility_rule(spark, sample):
    failures_df = (
        quality.silver_reject_counts(spark, sample).groupBy("rule_name").sum("failed")
    )
    assert {rule for rule, count in failures_df.collect() if count} == set(
        cleaning.plausibility_rules()
    )


def test_identical_fares_are_within_fare_bound(spark):
    trips_df = cleaning.standardize(
        make_bronze_df(spark, [make_bronze_trip(fare_amount=0.1)] * 10)
    )
    assert cleaning.silver_trips(trips_df).count() == 10


def test_fare_bound_calculation_includes_rejected_trips(spark):
    typical = [make_bronze_trip()] * 20
    expensive = make_bronze_trip(fare_amount=60.0)
    disputed = make_bronze_trip(fare_amount=900.0, payment_type=4)
    for rows, expected in (
        ([*typical, expensive], 20),
        ([*typical, expensive, disputed], 21),
    ):
        assert (
            cleaning.silver_trips(
                cleaning.standardize(make_bronze_df(spark, rows))
            ).count()
            == expected
        )


def test_stage_counts_are_reported(spark, lake):
    invalid_cases = [{"minutes": -1}, {"PULocationID": None}, {"payment_type": 4}]
    wrong_partition = make_bronze_trip(IN_FEBRUARY, partition_1="01")
    rows = [
        make_bronze_trip(),
        wrong_partition,
        *(make_bronze_trip(**overrides) for overrides in invalid_cases),
    ]
    counts = silver.load_month(
        lake, make_bronze_df(spark, [*rows, make_bronze_trip(IN_FEBRUARY)]), JANUARY
    )
    assert counts == silver.StageCounts(JANUARY, 5, 4, 3, 2, 1)


def test_load_accepts_uppercase_names_string_types_and_missing_fee_columns(
    spark, lake, caplog
):
    bronze_df = make_bronze_df(spark, [make_bronze_trip(payment_type=2)] * 2)
    source_columns = bronze_df.drop("Airport_fee", "cbd_congestion_fee").columns
    drifted_df = bronze_df.select(
        *(F.col(name).cast("string").alias(name.upper()) for name in source_columns)
    )
    silver.load_month(lake, drifted_df.withColumn("a.note", F.lit("?")), JANUARY)
    expected = make_silver_trip(payment_type="cash", tip_amount=0.0, airport_fee=None)
    stored_rows = lake.silver_trips.read().drop("year", "month").toArrow().to_pylist()
    assert stored_rows == [expected | {"cbd_congestion_fee": None}] * 2
    assert "airport_fee, cbd_congestion_fee" in caplog.text


def test_load_overwrites_only_target_month_even_with_empty_input(spark, lake):
    silver.load_months(
        lake,
        make_bronze_df(
            spark, [make_bronze_trip()] * 3 + [make_bronze_trip(IN_FEBRUARY)] * 2
        ),
    )
    february_files = data_files(f"{lake.silver_trips.path}/year=2019/month=02")
    for january_count in (2, 2, 0):
        silver.load_month(
            lake, make_bronze_df(spark, [make_bronze_trip()] * january_count), JANUARY
        )
        assert (
            values(lake.silver_trips.read(), "month")
            == ["01"] * january_count + ["02"] * 2
        )
    assert february_files <= data_files(lake.silver_trips.path)


def test_load_prunes_other_bronze_partitions(spark, lake):
    lake.bronze_trips.replace(
        make_bronze_df(
            spark, [make_bronze_trip()] * 2 + [make_bronze_trip(IN_FEBRUARY)]
        )
    )
    for path in data_files(f"{lake.bronze_trips.path}/partition_0=2019/partition_1=02"):
        path.write_text("made up for the test: unreadable")
    lake.register(lake.bronze_trips)
    assert (
        silver.load_month(
            lake, spark.table(lake.sql_name("bronze_trips")), JANUARY
        ).kept
        == 2
    )


def test_count_stored_trips_raises_on_trip_in_wrong_partition(spark, lake):
    january_df = make_df(spark, "silver_trips", [make_silver_trip()])
    lake.silver_trips.append(
        january_df.withColumns({"year": F.lit("2019"), "month": F.lit("02")})
    )
    with pytest.raises(ValueError, match="2019/02 holds 1 trips of 2019/01"):
        silver.count_stored_trips(lake, [FEBRUARY])


def test_quarantine_rerun_reflects_current_bronze_data(spark, lake):
    valid = [make_bronze_trip()] * 2
    disputed = [make_bronze_trip(payment_type=4)]
    for rows, expected in ((valid + disputed, 1), (valid + disputed, 1), (valid, 0)):
        assert (
            silver.quarantine(lake, make_bronze_df(spark, rows)).read().count()
            == expected
        )


def test_refile_recovers_misplaced_trips_but_not_duplicates_or_invalid_timestamps(
    spark,
):
    on_time = make_bronze_trip(extra=1.0)
    late = make_bronze_trip(extra=2.0, partition_1="02")
    duplicate = on_time | {"partition_1": "1"}
    invalid_timestamp = make_bronze_trip(
        datetime(2076, 1, 1), extra=3.0, partition_0="2019"
    )
    result_df = rides.refile(
        make_bronze_df(
            spark, [on_time, on_time, late, late, duplicate, invalid_timestamp]
        )
    )
    assert values(result_df, "extra", "partition_1") == [
        (1.0, "01"),
        (1.0, "01"),
        (2.0, "01"),
    ]


def test_settle_keeps_highest_unreversed_charge_per_ride(spark, either_size):
    totals_by_ride = {
        1: ([13.3], 13.3),
        2: ([13.3, 13.3], 13.3),
        3: ([15.0, 13.3, None], 15.0),
        4: ([13.3, 13.3, -13.3], None),
        5: ([13.3, 15.0, -15.0], 13.3),
        6: ([13.3, -9.0], 13.3),
        7: ([-13.3], None),
    }
    rows = [
        make_bronze_trip(DOLocationID=ride_id, total_amount=total, VendorID=None)
        for ride_id, (totals, _) in totals_by_ride.items()
        for total in totals
    ]
    assert values(
        rides.settle(make_bronze_df(spark, rows)), "dropoff_location_id", "total_amount"
    ) == [
        (ride_id, expected)
        for ride_id, (_, expected) in totals_by_ride.items()
        if expected
    ]


def test_unit_change_is_detected_as_drift_in_affected_column_only(spark):
    in_miles = [
        make_bronze_trip(day, trip_distance=4.0)
        for day in (datetime(2019, 1, 1), IN_FEBRUARY)
    ]
    in_kilometres = [make_bronze_trip(IN_FEBRUARY, trip_distance=6.4)] * 3
    bronze_df = make_bronze_df(spark, in_miles + in_kilometres)
    drift_df = compute_monthly_drift(bronze_df).where("shifted_share > 0")
    assert values(drift_df, "column_name", "shifted_share", "top_value") == [
        ("trip_distance", 0.75, 5)
    ]


def test_amounts_in_cents_are_detected_as_drift(spark):
    in_cents = make_bronze_trip(IN_FEBRUARY, tip_amount=200.0, total_amount=1330.0)
    bronze_df = make_bronze_df(
        spark, [make_bronze_trip(datetime(2019, 1, 1)), in_cents]
    )
    drift_df = compute_monthly_drift(bronze_df).where("shifted_share = 1")
    assert values(drift_df, "column_name") == ["tip_amount", "total_amount"]


def test_settle_matches_across_partitions_and_handles_large_amounts(spark):
    rows = [
        make_bronze_trip(
            DOLocationID=ride_id, total_amount=total, partition_1=partition
        )
        for ride_id, total, partition in [
            *((1, 13.3, "01"), (1, -13.3, "02")),
            *((2, 13.3, "01"), (2, 15.0, "02")),
            *((3, 2e9, "01"), (3, -2e9, "01"), (3, 5.0, "01")),
            *((4, 13.3, "02"), (4, 13.3, "03")),
        ]
    ]
    settled_df = rides.settle(make_bronze_df(spark, rows))
    final_charges = values(
        settled_df, "dropoff_location_id", "total_amount", "partition_1"
    )
    assert final_charges == [(2, 15.0, "01"), (3, 5.0, "01"), (4, 13.3, "03")]


def test_revenue_bridge_reconciles_with_silver_for_large_totals(spark, lake):
    bronze_df = make_bronze_df(
        spark, [make_bronze_trip(total_amount=2e9), make_bronze_trip(total_amount=0.5)]
    )
    silver.load_month(lake, bronze_df, JANUARY)
    revenue = sum(values(lake.silver_trips.read(), "total_amount"))
    bridge_rows = values(build_revenue_bridge(bronze_df), "outcome", "cents", "revenue")
    assert bridge_rows == [("kept", 200_000_000_050, revenue)]


def test_month_load_ignores_schema_drift_and_corruption_in_other_partitions(
    spark, tmp_path
):
    root = tmp_path / "bronze_trips.parquet/partition_0=2019"
    for pickup, data_type in ((datetime(2019, 1, 1), "double"), (IN_FEBRUARY, "long")):
        df = make_bronze_df(spark, [make_bronze_trip(pickup)] * 2).drop(
            *cleaning.PARTITION_COLUMNS
        )
        df = df.withColumn("passenger_count", F.col("passenger_count").cast(data_type))
        df.write.parquet(f"{root}/partition_1={pickup:%m}")
    assert values(queries.silver_backfill(spark, str(tmp_path)), "trips") == [2, 2]

    for path in data_files(f"{root}/partition_1=02"):
        path.write_text("made up for the test: unreadable")
    assert queries.silver_month_load(spark, str(tmp_path)).count() == 2
    assert values(queries.bronze_to_gold_month(spark, str(tmp_path)), "trips") == [2]
    assert queries.silver_month_load(spark, str(tmp_path), "2019", "03").count() == 0
