"""Declared schemas of the tables in every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """The fields of `parts` followed by the nullable `columns`."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, kind) for name, kind in columns.items()]
    )


def to_source_type_name(data_type: DataType) -> str:
    """The name by which a download's list of fields calls a type."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, FractionalType):
        return "double"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return "timestamp"
    return "string"


FILE_FIELDS = ArrayType(schema(name=STRING, dtype=STRING))

SOURCE_FILES = schema(
    file_id=BIGINT,
    url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    fields=FILE_FIELDS,
)

# A download with the reason why its file cannot be read, if it was tried and cannot.
CHECKED_FILES = schema(SOURCE_FILES, fault=STRING)

SOURCE_ROWS = schema(file_id=BIGINT, row_no=BIGINT, cells=ArrayType(STRING))

# A meter record, spelled as the fleets deliver it.
METER_RECORD = schema(
    VendorID=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=STRING,
    PULocationID=BIGINT,
    DOLocationID=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    Airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

# A row of a Parquet file. `extras` holds, by delivered name, what has no place in a meter record.
FILE_RECORD = schema(METER_RECORD, extras=MapType(STRING, STRING), row_no=BIGINT)

# Folder names are text, so that '01' and '1' stay apart.
BRONZE_PARTITION = schema(partition_0=STRING, partition_1=STRING)
MONTH_PARTITION = schema(year=STRING, month=STRING)

BRONZE_TRIPS = schema(METER_RECORD, BRONZE_PARTITION)

AMOUNTS = schema(
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)


def _build_trip_schema(rate_code: DataType, payment_type: DataType) -> StructType:
    ride = schema(
        pickup_datetime=TIMESTAMP,
        dropoff_datetime=TIMESTAMP,
        passenger_count=INT,
        trip_distance=DOUBLE,
        rate_code=rate_code,
        pickup_location_id=BIGINT,
        dropoff_location_id=BIGINT,
        payment_type=payment_type,
    )
    return schema(ride, AMOUNTS, cbd_congestion_fee=DOUBLE)


# A trip with canonical names and types whose codes are still numbers.
TYPED_TRIP = _build_trip_schema(rate_code=DOUBLE, payment_type=INT)

# No trip reaches silver from a file that lacks one of these.
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "passenger_count",
    "rate_code",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

SILVER_TRIPS = schema(
    _build_trip_schema(rate_code=STRING, payment_type=STRING),
    trip_duration_minutes=DOUBLE,
    pickup_hour=INT,
    pickup_date=DATE,
)

FACT_TRIPS = schema(
    schema(
        trip_id=BIGINT,
        date_id=BIGINT,
        time_id=BIGINT,
        pickup_location_id=BIGINT,
        dropoff_location_id=BIGINT,
        rate_code_id=BIGINT,
        payment_type_id=BIGINT,
        passenger_count=INT,
        trip_distance=DOUBLE,
        trip_duration_minutes=DOUBLE,
    ),
    AMOUNTS,
    pickup_date=DATE,
)

FACT_UPDATES = schema(schema(update_id=BIGINT, revised_at=TIMESTAMP), FACT_TRIPS)

TRIP_VERSIONS = schema(trip_id=BIGINT, revised_at=TIMESTAMP, update_id=BIGINT)

RUN_REQUESTS = schema(
    run_id=BIGINT,
    requested_at=TIMESTAMP,
    conf=schema(year=STRING, month=STRING, file_key=STRING),
)

DIMENSION_TABLES = {
    "dim_date": schema(
        date_id=BIGINT,
        pickup_date=DATE,
        year=INT,
        month=INT,
        day=INT,
        day_of_week=INT,
        quarter=INT,
    ),
    "dim_time": schema(time_id=BIGINT, pickup_hour=INT),
    "dim_location": schema(location_id=BIGINT, is_airport=BOOLEAN),
    "dim_rate_code": schema(rate_code_id=BIGINT, rate_code=STRING),
    "dim_payment_type": schema(
        payment_type_id=BIGINT, payment_type=STRING, is_cancellation=BOOLEAN
    ),
}

TABLES = {
    "source_files": SOURCE_FILES,
    "source_rows": SOURCE_ROWS,
    "bronze_trips": BRONZE_TRIPS,
    "silver_trips": SILVER_TRIPS,
    "fact_trips": FACT_TRIPS,
    "fact_updates": FACT_UPDATES,
    "run_requests": RUN_REQUESTS,
    **DIMENSION_TABLES,
}
