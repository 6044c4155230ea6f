"""Test data builders. Each row builder returns a valid row with the given overrides applied."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse import Star, schemas

NOON = datetime(2019, 1, 15, 12)

_DEFAULT_AMOUNTS = {
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
    "congestion_surcharge": 0.0,
}


def make_bronze_trip(pickup: datetime = NOON, minutes: float = 10, **changes) -> dict:
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        **_DEFAULT_AMOUNTS,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
        "partition_0": f"{pickup:%Y}",
        "partition_1": f"{pickup:%m}",
        **changes,
    }


def make_silver_trip(pickup: datetime = NOON, minutes: float = 10, **changes) -> dict:
    return {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code": "standard_rate",
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": "credit_card",
        **_DEFAULT_AMOUNTS,
        "airport_fee": 0.0,
        "trip_duration_minutes": float(minutes),
        "pickup_hour": pickup.hour,
        "pickup_date": pickup.date(),
        **changes,
    }


def fact_trip(trip_id: int, day: date = NOON.date(), **changes) -> dict:
    ids = {
        "date_id": day.toordinal(),
        "time_id": 12,
        "rate_code_id": 1,
        "payment_type_id": 1,
    }
    return make_silver_trip() | ids | {"trip_id": trip_id, "pickup_date": day} | changes


def make_fact_update(
    update_id: int, trip_id: int, revised_at: datetime = NOON, **changes
) -> dict:
    return fact_trip(trip_id, **changes) | {
        "update_id": update_id,
        "revised_at": revised_at,
    }


def make_date_row(date_id: int, day: date) -> dict:
    return {
        "date_id": date_id,
        "pickup_date": day,
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "day_of_week": day.isoweekday() % 7 + 1,
        "quarter": (day.month + 2) // 3,
    }


def make_source_file(
    file_id: int, name: str = "fleet_2019-01.parquet", **changes
) -> dict:
    fields = [
        {"name": field.name, "dtype": schemas.to_source_type_name(field.dataType)}
        for field in schemas.METER_RECORD
    ]
    # Placeholder URL for tests.
    url = f"https://files.example/{name}"
    defaults = {"url": url, "fetched_at": NOON, "http_status": 200, "fields": fields}
    return {"file_id": file_id} | defaults | changes


def make_source_row(file_id: int, row_no: int, **changes) -> dict:
    trip = make_bronze_trip(**changes)
    cells = [
        None if trip[name] is None else str(trip[name])
        for name in schemas.METER_RECORD.names
    ]
    return {"file_id": file_id, "row_no": row_no, "cells": cells}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def make_simple_star(spark: SparkSession, trips: list[dict]) -> Star:
    """Build a star schema from `fact_trip` rows, using the pickup hour as `time_id`."""
    days = {trip["pickup_date"] for trip in trips}
    tables = {
        "fact_trips": trips,
        "dim_date": [make_date_row(day.toordinal(), day) for day in days],
        "dim_time": [{"time_id": hour, "pickup_hour": hour} for hour in range(24)],
        "dim_location": [{"location_id": zone, "is_airport": False} for zone in (1, 2)],
        "dim_rate_code": [
            {"rate_code_id": 1, "rate_code": "standard_rate"},
            {"rate_code_id": 2, "rate_code": "jfk"},
        ],
        "dim_payment_type": [
            {
                "payment_type_id": 1,
                "payment_type": "credit_card",
                "is_cancellation": False,
            },
            {
                "payment_type_id": 3,
                "payment_type": "no_charge",
                "is_cancellation": True,
            },
        ],
    }
    return Star(lambda name: make_df(spark, name, tables[name]))


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def data_files(folder: str) -> set[Path]:
    """Return a table's Parquet files. Spark names each uniquely, so rewrites are detectable."""
    return set(Path(folder).rglob("*.parquet"))
