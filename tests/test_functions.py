"""Edge-case tests for column functions."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse import schemas
from farehouse.functions import casts, clock, money
from farehouse.functions.names import canonical_name, canonical_name_of


def apply_column_function(spark, column_fn, inputs: list) -> list:
    table = pa.table({"value": inputs})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("name", "canonical"),
    [
        ("TPEP_PICKUP_DATETIME", "pickup_datetime"),
        ("RateCodeID", "rate_code"),
        ("puLocationId", "pickup_location_id"),
        ("VendorID", "vendor_id"),
        ("MTATax", "mta_tax"),
        ("Trip_Distance", "trip__distance"),
        ("meter2Note", "meter2_note"),
        ("tolls_amount ", "tolls_amount "),
        ("", ""),
    ],
)
def test_canonical_name(name, canonical):
    assert canonical_name(name) == canonical


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aZbY1_ \nÄ", max_size=8), min_size=50, max_size=100))
def test_canonical_name_expression_matches_python_implementation(spark, names):
    assert apply_column_function(spark, canonical_name_of, names) == list(
        map(canonical_name, names)
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("target", "readings"),
    [
        (
            schemas.DOUBLE,
            {" +1 ": 1.0, ".5": 0.5, "2.": 2.0, "-1e1": -10.0, "1e-400": 0.0},
        ),
        (
            schemas.DOUBLE,
            dict.fromkeys(["", ".", "NaN", "inf", "1e400", "1d", "1,5", "３", "1\n"]),
        ),
        (
            schemas.INT,
            {"1.9": 1, "-1.9": -1, "-.5": 0, "25e-1": 2, "2147483647.9": 2**31 - 1},
        ),
        (schemas.INT, dict.fromkeys(["2147483648", "3e9", "-3e9", "\t1"])),
        (
            schemas.BIGINT,
            {"9007199254740993.0": 2**53 + 1, str(-(2**63)): -(2**63), "1e3": 1000},
        ),
        (
            schemas.BIGINT,
            dict.fromkeys([str(2**63), "9.223372036854775808e18", "-1e19", "1e400"]),
        ),
        (
            schemas.TIMESTAMP,
            {"2019-03-10T02:30:00.5": datetime(2019, 3, 10, 2, 30, 0, 500_000)},
        ),
        (
            schemas.TIMESTAMP,
            dict.fromkeys(["2019-01-15", "2019-02-29 01:00:00", "1/2/2019 7:05"]),
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, setting, ansi, target, readings):
    setting("spark.sql.ansi.enabled", ansi)
    parsed = apply_column_function(
        spark, lambda col: casts.parse(col, target), list(readings)
    )
    assert parsed == list(readings.values())


def test_non_finite_and_out_of_range_numbers_become_null(spark):
    numbers = [6.9, -0.5, float("nan"), float("inf"), 1e12]
    as_int = apply_column_function(
        spark, lambda col: casts.convert(col, schemas.DOUBLE, schemas.INT), numbers
    )
    assert as_int == [6, 0, None, None, None]
    assert apply_column_function(spark, casts.finite, numbers) == [
        6.9,
        -0.5,
        None,
        None,
        1e12,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-1e15, 1e15), min_size=50, max_size=100))
def test_nearest_whole_matches_spark_round(spark, numbers):
    numbers = [*numbers, 0.5, -0.5, 2.5, -2.5, 0.49999999999999994, 100.49999999999999]
    expected = apply_column_function(
        spark, lambda col: F.round(col).cast("bigint"), numbers
    )
    assert apply_column_function(spark, money.nearest_whole, numbers) == expected


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-15 12:00:00.999", "2019-01-15 12:01:00.001", 1.0),
        ("2019-01-15 12:00:00.9", "2019-01-15 12:00:00.1", 0.0),
        ("2019-01-15 12:00:01", "2019-01-15 12:00:00", None),
        ("2019-03-10 01:45:00", "2019-03-10 03:15:00", 90.0),
        ("1969-12-31 23:59:30.5", "1970-01-01 00:00:30.5", 1.0),
    ],
)
def test_minutes_between_uses_wall_clock_time(spark, start, end, minutes):
    end_col = F.lit(end).cast("timestamp_ntz")
    start_times = [datetime.fromisoformat(start)]
    assert apply_column_function(
        spark, lambda col: clock.minutes_between(col, end_col), start_times
    ) == [minutes]


def test_hour_start_ignores_session_timezone_dst_gap(spark):
    assert apply_column_function(
        spark, clock.hour_start, [datetime(2019, 3, 10, 2, 30)]
    ) == [datetime(2019, 3, 10, 2)]
