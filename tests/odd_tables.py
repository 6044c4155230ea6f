"""A small test snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from farehouse import schemas
from tests.building import (
    NOON,
    make_bronze_trip,
    make_date_row,
    make_source_file,
    fact_trip,
    make_silver_trip,
    make_source_row,
)

HUGE_ID = 2**53 + 1
ZONES = [1, 1, 1, 2, 2, 3, 4, -7, HUGE_ID]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -12.5,
    1e12,
    0.005,
    1.005,
]

# Near year and month boundaries, both daylight-saving transitions and the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    datetime(2018, 12, 31, 23, 30),
    NOON,
    NOON,
    datetime(2019, 1, 31, 23),
    datetime(2019, 3, 10, 1, 30),
    datetime(2019, 11, 3, 0, 30),
    datetime(1969, 12, 31, 23, 30),
]

MALFORMED_CELLS = [
    *(
        None,
        "",
        "  ",
        " 2 ",
        "\t2",
        "2\n",
        "+1",
        ".5",
        "-.5",
        "2.",
        "1e1",
        "1E-400",
        "1e400",
        ".",
    ),
    *(
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,5",
        "３",
        "2147483648",
        "9007199254740993",
        "1e19",
    ),
    *(
        "9223372036854775808",
        "-9223372036854775808",
        "2019-01-15",
        "2019-01-15T12:00:00.5",
    ),
    *(
        "2019-02-30 12:00:00",
        "2019-01-15 24:00:00",
        "2019-01-15 12:00:60",
        "2019-01-15 12:00:00Z",
    ),
    *("2019-01-15 12:00:00.1234567", " 2019-03-10 02:30:00 ", "0000-01-01 00:00:00"),
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    dimensions = _generate_dimensions()
    fact_rows = _generate_fact_trips(rng)
    source_files = _generate_source_files()
    return {
        "source_files": source_files,
        "source_rows": _generate_source_rows(rng, len(source_files)),
        "bronze_trips": _generate_bronze_trips(rng),
        "silver_trips": _generate_silver_trips(rng, fact_rows),
        "fact_trips": fact_rows,
        "fact_updates": _generate_fact_updates(rng, fact_rows),
        "run_requests": _generate_run_requests(),
        **dimensions,
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    microseconds = rng.choice([0, 0, 0, 1, 999_999])
    minutes = rng.choice([0, 0, 15, 29, 30, 60, 90, 121])
    return rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


def _generate_source_files() -> list[dict]:
    fields = make_source_file(0)["fields"]

    def make_fields(*names: str | None) -> list[dict]:
        return [{"name": name, "dtype": "double"} for name in names]

    variations = [
        {},
        {},
        {"fetched_at": NOON - timedelta(days=1)},
        {"fetched_at": NOON + timedelta(days=1), "http_status": 400},
        {"http_status": None, "fields": None},
        {"name": "Fleet_2019-01.parquet", "http_status": 399, "fields": fields[:-2]},
        {
            "url": "_2019-03.parquet",
            "fields": [f | {"name": f["name"].upper()} for f in fields],
        },
        {
            "name": "río *_2019-01.parquet",
            "fields": fields + make_fields("fareAmount", "AIRPORT_FEE"),
        },
        {"name": "empty_2019-11.parquet", "fields": []},
        {
            "name": "shifted_2019-01.parquet",
            "fields": [None, *make_fields(None, ""), *fields[3:]],
        },
        {
            "name": "untyped_2019-01.parquet",
            "fields": [f | {"dtype": None} for f in fields],
        },
        {
            "name": "a_2019-13.parquet",
            "fields": make_fields("MTATax", "Trip_Distance", "a1BcDe", " Ab"),
        },
        {
            "name": "a_2019-01.parquet\n",
            "fields": make_fields("x\nAb", "ÄbCd", "aBcDeF", "ABC"),
        },
        {"name": "a_２０１９-01.parquet", "fields": fields[::-1]},
        {"name": "a_2019-01.PARQUET"},
        {"name": "a_2019-01.parquet/"},
        {"name": "lost_2019-02.parquet", "http_status": 503},
        {"name": "lost_2019-02.parquet", "http_status": None},
    ]
    return [
        make_source_file(file_id, **overrides)
        for file_id, overrides in enumerate(variations, 1)
    ]


def _generate_source_rows(rng: random.Random, n_files: int) -> list[dict]:
    n_columns = len(schemas.METER_RECORD)
    rows = [
        {"file_id": 2, "row_no": 100 + i, "cells": [cell] * n_columns}
        for i, cell in enumerate(MALFORMED_CELLS)
    ]
    # The last file_id is an orphan key with no matching row in source_files.
    for file_id in range(1, n_files + 2):
        for row_no in range(1, 13):
            row = make_source_row(
                file_id,
                row_no,
                pickup=_generate_timestamp(rng),
                fare_amount=5.0 + row_no,
            )
            cells = row["cells"]
            cells[rng.randrange(n_columns)] = rng.choice(MALFORMED_CELLS)
            cell_variants = [
                cells,
                cells,
                cells,
                cells,
                [*cells, "7", "8"],
                cells[:5],
                [],
                None,
            ]
            rows.append(row | {"cells": rng.choice(cell_variants)})
    return rows


def _generate_bronze_trips(rng: random.Random) -> list[dict]:
    double_columns = [
        field.name for field in schemas.METER_RECORD if field.dataType == schemas.DOUBLE
    ]
    edge_case_values = {
        **dict.fromkeys(double_columns, EDGE_CASE_NUMBERS),
        "passenger_count": [*EDGE_CASE_NUMBERS, -0.5, 0.9, 6.9, 7.0],
        "RatecodeID": [None, math.nan, 1.5, 6.0, 99.0],
        "payment_type": [None, 0, 4, 2**32 + 1],
        "VendorID": [None, 2],
        "store_and_fwd_flag": [None, "", "n", "N "],
        "tpep_pickup_datetime": [None, datetime(2076, 5, 1)],
        "tpep_dropoff_datetime": [None],
        "PULocationID": [None, 900, 901],
        "DOLocationID": [None],
        "partition_0": ["19", "2019 "],
        "partition_1": ["1", "02", "03 (1)", "13", "01\n", "a=b%20:*"],
    }
    rows = []
    for _ in range(900):
        row = make_bronze_trip(
            _generate_timestamp(rng),
            rng.choice([10, 10, 10, 45.5, 90, 1, 240, 0.99, 240.02, 0, -5]),
            PULocationID=rng.choice(ZONES),
            payment_type=rng.choice([1, 1, 2, 3, 5, 6]),
            fare_amount=round(rng.paretovariate(1.2) * 4, 2),
            Airport_fee=rng.choice([0.0, 0.0, 0.0, 1.25]),
        )
        for column in rng.sample(sorted(edge_case_values), rng.choice([0, 0, 1, 2])):
            row[column] = rng.choice(edge_case_values[column])
        rows.append(row)
    duplicates = rng.choices(rows, k=120)
    cross_partition_duplicates = [
        row | {"partition_1": "02"} for row in duplicates[:20]
    ]
    reversals = [row | {"total_amount": -13.3} for row in duplicates[10:70]]
    equal_fares = [make_bronze_trip(PULocationID=800, fare_amount=0.1)] * 30
    return rows + duplicates + cross_partition_duplicates + reversals + equal_fares


_FACT_DAYS = [
    date(2017, 12, 31),
    *(date(2018, 6, 2) + timedelta(weeks=weeks) for weeks in (0, 1, 2, 3, 5, 8, 9, 10)),
    date(2018, 8, 1),
    date(2018, 12, 30),
    date(2018, 12, 31),
]


def _generate_dimensions() -> dict[str, list[dict]]:
    days = [*_FACT_DAYS[1:], NOON.date()]
    rate_codes = ["standard_rate", "jfk", "standard_rate", "JFK", ""]
    payment_types = ["credit_card", "no_charge", "credit_card", "Credit_card", "voided"]
    tables = {
        "dim_date": [
            make_date_row(day.toordinal() + n, day) for day in days for n in (0, 2**40)
        ],
        "dim_time": [{"time_id": i, "pickup_hour": i % 23} for i in range(40)],
        "dim_location": [
            {"location_id": zone, "is_airport": is_airport}
            for zone, is_airport in [
                (1, False),
                (2, False),
                (2, True),
                (4, False),
                (55, True),
            ]
        ],
        "dim_rate_code": [
            {"rate_code_id": i, "rate_code": code} for i, code in enumerate(rate_codes)
        ],
        "dim_payment_type": [
            {
                "payment_type_id": i,
                "payment_type": name,
                "is_cancellation": name == "no_charge",
            }
            for i, name in enumerate(payment_types)
        ],
    }
    return {name: rows + rows[::2] for name, rows in tables.items()}


def _generate_fact_trips(rng: random.Random) -> list[dict]:
    rows = []
    for day in rng.choices(_FACT_DAYS, [1, 4, 4, 5, 4, 12, 1, 4, 4, 4, 2, 2], k=500):
        row = fact_trip(
            0,
            day,
            date_id=rng.choice([day.toordinal(), day.toordinal() + 2**40, None]),
            time_id=rng.choice([None, *range(42)]),
            rate_code_id=rng.choice([0, 0, 0, 2, 2, 1, 3, 4, 9, None]),
            payment_type_id=rng.choice([0, 0, 2, 1, 3, 4, 9, None]),
            pickup_location_id=rng.choice(ZONES),
            dropoff_location_id=rng.choice([*ZONES, 77]),
            trip_distance=rng.choice([0.0, -1.0, 0.4, 1.0, 2.0, 4.99, 5.0, 20.0, 90.0]),
            trip_duration_minutes=rng.choice(
                [0.0, 0.008, 0.025, 1.0, 7.5, 12.0, 31.1, 240.0]
            ),
            fare_amount=rng.choice(
                [0.0, -3.0, 9.995, 10.0, 10.0, 10.5, 11.0, 12.125, 480.0]
            ),
            tip_amount=rng.choice([0.0, 0.004, -0.004, -1.0, 1.5, 2.0, 99.0]),
            total_amount=rng.choice([0.0, -20.005, 13.3, 13.305, 52.0]),
            tolls_amount=rng.choice([None, 0.0, 6.12]),
            airport_fee=rng.choice([None, 0.0, 1.25]),
        )
        rows.append(row)
    reloaded_trips = [row | {"date_id": None} for row in rng.choices(rows, k=60)]
    isolated_zone_trip = fact_trip(
        0, _FACT_DAYS[0], pickup_location_id=88, dropoff_location_id=88
    )
    rows = [*rows, *reloaded_trips, isolated_zone_trip | {"total_amount": -1.0}]
    base_ids = rng.sample(range(-5, 10_000), len(rows))
    return [
        row | {"trip_id": base_id * 2**31}
        for row, base_id in zip(rows, base_ids, strict=True)
    ]


def _generate_silver_trips(rng: random.Random, fact_rows: list[dict]) -> list[dict]:
    rows = [
        make_silver_trip(
            _generate_timestamp(rng),
            rng.choice([0, -5, 15, 30, 60, 61.5, 3000]),
            pickup_location_id=rng.choice(ZONES),
            dropoff_location_id=rng.choice(ZONES),
            rate_code=rng.choice(["standard_rate", "jfk", "jfk ", "group_ride", ""]),
            payment_type=rng.choice(["credit_card", "no_charge", "NO_CHARGE", "cash"]),
            total_amount=rng.choice([0.0, 13.3, 20.0]),
            airport_fee=rng.choice([None, 0.0, -1.0]),
        )
        for _ in range(200)
    ]
    airport_trip = make_silver_trip(
        pickup_location_id=4, dropoff_location_id=60, airport_fee=1.25
    )
    loaded_trips = (
        [row for row in fact_rows if row["pickup_date"] == _FACT_DAYS[0]]
        + fact_rows[:20]
        + fact_rows[:5]
    )
    date_gap_trip = make_silver_trip(datetime(2018, 6, 5))
    return [*rows, *rows[:40], airport_trip, date_gap_trip, *loaded_trips]


def _generate_fact_updates(rng: random.Random, fact_rows: list[dict]) -> list[dict]:
    # Move every trip on the first date to another pickup_date, leaving the first date empty.
    first_day_ids = [
        row["trip_id"] for row in fact_rows if row["pickup_date"] == _FACT_DAYS[0]
    ]
    other_ids = rng.choices(
        [*(row["trip_id"] for row in fact_rows[:15]), 1, 3, HUGE_ID], k=60
    )
    rows = [
        rng.choice(fact_rows)
        | {
            "update_id": 1000 - i,
            "trip_id": trip_id,
            "revised_at": rng.choice(EDGE_CASE_TIMESTAMPS),
            "pickup_date": rng.choice([*_FACT_DAYS[-3:], NOON.date()]),
        }
        for i, trip_id in enumerate(first_day_ids + other_ids)
    ]
    return rows + rows[::3]


def _generate_run_requests() -> list[dict]:
    year_months = [
        *(("2019", "03"), ("2019", "01"), (None, "03"), ("2019", None), ("2020", "02")),
        *(("", "x"), ("2019", ""), ("2019", "1"), ("2019", "13"), ("2019 ", "01")),
        *(
            ("2019", "01\n"),
            ("２０１９", "01"),
            ("1969", "12"),
            ("0000", "01"),
            ("9999", "12"),
        ),
    ]
    confs = [None, *({"year": year, "month": month} for year, month in year_months)]
    return [
        {"run_id": 50 - i, "requested_at": EDGE_CASE_TIMESTAMPS[i % 2], "conf": conf}
        for i, conf in enumerate(confs)
    ]
