"""Independent DuckDB SQL reference queries for the load jobs, run on the snapshot's tables.

The tests compare each job's result with its reference SQL. Names ending in `_CTE` are shared CTEs.
"""

DOWNLOADS_CTE = r"""
named AS (
    SELECT *, string_split(url, '/')[-1] AS file_name,
        regexp_matches(file_name, '_[0-9]{4}-(0[1-9]|1[0-2])\.parquet\z') AS well_named,
        coalesce(http_status < 400, false) AS arrived
    FROM source_files
), downloads AS (
    SELECT file_id, file_name,
        CASE WHEN NOT well_named THEN 'bad_name'
            WHEN NOT arrived THEN 'download_failed'
            WHEN row_number() OVER (
                PARTITION BY file_name, arrived ORDER BY fetched_at DESC, file_id DESC
            ) > 1 THEN 'replaced'
            ELSE 'landed' END AS status,
        CASE WHEN well_named THEN file_name[-15:-12] END AS year,
        CASE WHEN well_named THEN file_name[-10:-9] END AS month
    FROM named
)"""

FIELDS_CTE = """
listed_fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
    FROM source_files
), named_fields AS (
    SELECT file_id, position, field.name AS source_name, field.dtype AS dtype,
        CASE lower(field.name)
            WHEN 'tpep_pickup_datetime' THEN 'pickup_datetime'
            WHEN 'tpep_dropoff_datetime' THEN 'dropoff_datetime'
            WHEN 'ratecodeid' THEN 'rate_code'
            WHEN 'pulocationid' THEN 'pickup_location_id'
            WHEN 'dolocationid' THEN 'dropoff_location_id'
            WHEN 'airport_fee' THEN 'airport_fee'
            ELSE lower(coalesce(array_to_string([
                CASE WHEN i > 1 AND field.name[i] SIMILAR TO '[A-Z]'
                    AND (field.name[i - 1] SIMILAR TO '[a-z0-9]'
                        OR field.name[i + 1] SIMILAR TO '[a-z]')
                THEN '_' ELSE '' END || field.name[i]
                FOR i IN range(1, length(field.name) + 1)
            ], ''), '')) END AS column_name
    FROM listed_fields WHERE field.name IS NOT NULL
)"""

_TYPED_COLUMNS = {
    "pickup_datetime": "as_time",
    "dropoff_datetime": "as_time",
    "passenger_count": "as_int",
    "trip_distance": "as_double",
    "rate_code": "as_double",
    "pickup_location_id": "as_bigint",
    "dropoff_location_id": "as_bigint",
    "payment_type": "as_int",
    "fare_amount": "as_double",
    "extra": "as_double",
    "mta_tax": "as_double",
    "tip_amount": "as_double",
    "tolls_amount": "as_double",
    "improvement_surcharge": "as_double",
    "total_amount": "as_double",
    "congestion_surcharge": "as_double",
    "airport_fee": "as_double",
    "cbd_congestion_fee": "as_double",
}
_READINGS = ", ".join(
    f"('{name}', '{cast_col}')" for name, cast_col in _TYPED_COLUMNS.items()
)
_PIVOT = ", ".join(
    f"max({cast_col}) FILTER (column_name = '{name}') AS {name}"
    for name, cast_col in _TYPED_COLUMNS.items()
)

CELLS_CTE = rf"""{FIELDS_CTE},
positions AS (
    SELECT file_id, column_name, reading, min(position) AS position
    FROM named_fields JOIN (VALUES {_READINGS}) readings(column_name, reading) USING (column_name)
    GROUP BY ALL
), read_cells AS (
    SELECT file_id, row_no, column_name, reading, cells[position] AS cell, trim(cell, ' ') AS text,
        CASE WHEN text
            SIMILAR TO '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
            AND text NOT LIKE '0000%' THEN TRY_CAST(text AS TIMESTAMP) END AS as_time,
        CASE WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS as_double,
        CASE WHEN text SIMILAR TO '[+-]?\d+(\.\d*)?'
            THEN TRY_CAST(split_part(text, '.', 1) AS BIGINT)
            ELSE TRY_CAST(trunc(as_double) AS BIGINT) END AS as_bigint,
        TRY_CAST(as_bigint AS INT) AS as_int
    FROM source_rows JOIN positions USING (file_id)
)"""

TYPED_RECORDS_CTE = f"""{CELLS_CTE},
typed_records AS (
    SELECT file_id, row_no, {_PIVOT}
    FROM source_rows LEFT JOIN read_cells USING (file_id, row_no)
    WHERE file_id IN (SELECT file_id FROM source_files)
    GROUP BY file_id, row_no
)"""

_FINITE_AMOUNTS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name, cast_col in _TYPED_COLUMNS.items()
    if cast_col == "as_double" and name != "rate_code"
)

TYPED_BRONZE_CTE = f"""
typed AS (
    SELECT partition_0, partition_1,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(trunc(passenger_count) AS INT) AS passenger_count, RatecodeID AS rate_code,
        PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type,
        {_FINITE_AMOUNTS}
    FROM bronze_trips
)"""

# Requires a `typed` relation. `judged` holds every record with its validation results, and `kept`
# holds the silver trips.
RULES_CTE = """
staged AS (
    SELECT * REPLACE (CASE WHEN payment_type = 2 THEN 0 ELSE tip_amount END AS tip_amount),
        (epoch_us(date_trunc('second', dropoff_datetime))
            - epoch_us(date_trunc('second', pickup_datetime))) // 1000000 / 60 AS minutes,
        (pickup_datetime < dropoff_datetime) IS TRUE AS time_ordered,
        time_ordered AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
            AND trip_distance IS NOT NULL AS complete,
        complete AND strftime(pickup_datetime, '%Y') = partition_0
            AND strftime(pickup_datetime, '%m') = partition_1 AS in_month,
        CASE rate_code WHEN 1 THEN 'standard_rate' WHEN 2 THEN 'jfk' WHEN 3 THEN 'newark'
            WHEN 4 THEN 'nassau_or_westchester' WHEN 5 THEN 'negotiated_fare'
            WHEN 6 THEN 'group_ride' END AS rate_label,
        CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
            WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided' END AS payment_label
    FROM typed
), bounded AS (
    SELECT *, CASE WHEN count(fare_amount) OVER peers < 2 THEN NULL
        WHEN min(fare_amount) OVER peers = max(fare_amount) OVER peers
            THEN min(fare_amount) OVER peers
        ELSE avg(fare_amount) OVER peers + 3 * stddev_samp(fare_amount) OVER peers END AS bound
    FROM staged
    WINDOW peers AS (PARTITION BY partition_0, partition_1, pickup_location_id, in_month)
), judged AS (
    SELECT *, list_filter([
        if(trip_distance BETWEEN 0 AND 100, NULL, 'distance'),
        if(fare_amount >= 0, NULL, 'fare'),
        if(tip_amount >= 0, NULL, 'tip'),
        if(total_amount >= 0, NULL, 'total'),
        if(passenger_count BETWEEN 1 AND 6 OR (passenger_count = 0 AND payment_type = 3),
            NULL, 'passengers'),
        if(payment_type IN (1, 2, 3, 5, 6), NULL, 'payment'),
        if(fare_amount <= bound, NULL, 'fare_bound'),
        if(rate_label IS NOT NULL, NULL, 'rate_code'),
        if(minutes BETWEEN 1 AND 240, NULL, 'duration')
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM bounded
), kept AS (
    SELECT pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
        rate_label AS rate_code, pickup_location_id, dropoff_location_id,
        payment_label AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
        minutes AS trip_duration_minutes, hour(pickup_datetime)::INT AS pickup_hour,
        pickup_datetime::DATE AS pickup_date
    FROM judged WHERE in_month AND len(broken) = 0
)"""

JUDGED_BRONZE_CTE = f"{TYPED_BRONZE_CTE}, {RULES_CTE}"

REQUESTS_CTE = """
requests AS (
    SELECT run_id, requested_at, coalesce(conf.year, '2019') AS year,
        coalesce(conf.month, '01') AS month,
        CASE WHEN year = '' OR month = '' THEN 'missing'
            WHEN year SIMILAR TO '[0-9]{4}' AND month SIMILAR TO '0[1-9]|1[0-2]' THEN 'valid'
            ELSE 'malformed' END AS status
    FROM run_requests
)"""

WINNING_UPDATES_CTE = """
winners AS (
    SELECT * FROM fact_updates
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revised_at DESC, update_id DESC) = 1
)"""

AIRPORT_FLAGS_CTE = """
flags AS (
    SELECT location_id, coalesce(max(airport_fee) > 0, false) AS is_airport
    FROM (
        SELECT pickup_location_id AS location_id, airport_fee FROM silver_trips
        UNION ALL SELECT dropoff_location_id, airport_fee FROM silver_trips
    ) GROUP BY location_id
)"""

# One row per fact row, enriched with the hour, rate code and payment type from the dimensions.
LABELLED_FACT_CTE = """
labelled AS (
    SELECT * FROM fact_trips
    LEFT JOIN (SELECT DISTINCT * FROM dim_time) USING (time_id)
    LEFT JOIN (SELECT DISTINCT * FROM dim_rate_code) USING (rate_code_id)
    LEFT JOIN (SELECT DISTINCT * FROM dim_payment_type) USING (payment_type_id)
)"""

IS_NEW_DATE = "coalesce(pickup_date > (SELECT max(pickup_date) FROM fact_trips), true)"

_COPIED_TO_FACT = """pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
    trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, pickup_date"""

LAND_SOURCE_FILES = f"""
WITH {DOWNLOADS_CTE}
SELECT *, (
    SELECT count(*) FROM source_rows r WHERE r.file_id = d.file_id AND d.status = 'landed'
) AS bronze_rows
FROM downloads d
"""

SOURCE_ROWS_TYPED = f"WITH {TYPED_RECORDS_CTE} SELECT * FROM typed_records"

BRONZE_TRIPS_DECODED = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    rate_label AS rate_code, payment_label AS payment_type, tip_amount,
    CASE WHEN minutes >= 0 THEN minutes END AS trip_duration_minutes,
    hour(pickup_datetime)::INT AS pickup_hour, pickup_datetime::DATE AS pickup_date
FROM staged
"""

SILVER_MONTH_LOAD = f"""
WITH {JUDGED_BRONZE_CTE} SELECT * FROM kept WHERE strftime(pickup_date, '%Y-%m') = '2019-01'
"""

SILVER_BACKFILL = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT pickup_date, pickup_location_id, count(*) AS trips, sum(fare_amount) AS fare_sum,
    sum(tip_amount) AS tip_sum, sum(trip_duration_minutes) AS minutes_sum
FROM kept GROUP BY ALL
"""

SILVER_QUARANTINE = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT partition_0, partition_1, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, total_amount,
    CASE WHEN NOT time_ordered THEN 'time_order' WHEN NOT complete THEN 'missing_key'
        WHEN NOT in_month THEN 'wrong_month' ELSE broken[1] END AS reason
FROM judged WHERE reason IS NOT NULL
"""

INVENTORY_COLUMNS = """date_trunc('month', pickup_date)::DATE AS pickup_month, count(*) AS trips,
    count(DISTINCT pickup_date) AS days, max(day(last_day(pickup_date))) - days AS missing_days,
    min(pickup_date) AS first_date, max(pickup_date) AS last_date, sum(total_amount) AS revenue"""

MISFILED_TRIPS_RECOVERY = f"""
WITH homed AS (
    SELECT * REPLACE (
            strftime(tpep_pickup_datetime, '%Y') AS partition_0,
            strftime(tpep_pickup_datetime, '%m') AS partition_1
        ),
        b.partition_0 || '/' || b.partition_1 = strftime(tpep_pickup_datetime, '%Y/%m') AS at_home
    FROM bronze_trips b
), refiled AS (
    SELECT * EXCLUDE (at_home) FROM homed WHERE at_home
    UNION ALL (
        SELECT * EXCLUDE (at_home) FROM homed
        SEMI JOIN bronze_trips USING (partition_0, partition_1)
        EXCEPT SELECT * EXCLUDE (at_home) FROM homed WHERE at_home
    )
), {JUDGED_BRONZE_CTE.replace("FROM bronze_trips", "FROM refiled")}
SELECT {INVENTORY_COLUMNS} FROM kept GROUP BY pickup_month
"""

SETTLED_TRIPS_LOAD = f"""
WITH priced AS (
    SELECT *, (
            VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        )::VARCHAR AS ride,
        CASE WHEN isfinite(total_amount) THEN round(total_amount * 100) END AS cents,
        strftime(tpep_pickup_datetime, '%Y') AS own_year,
        strftime(tpep_pickup_datetime, '%m') AS own_month,
        bool_or(partition_0 = own_year AND partition_1 = own_month) OVER (PARTITION BY ride) AS home
    FROM bronze_trips
), settled AS (
    SELECT * REPLACE (
        if(home, own_year, partition_0) AS partition_0,
        if(home, own_month, partition_1) AS partition_1
    )
    FROM priced p
    ANTI JOIN (FROM priced WHERE cents < 0) r ON r.ride = p.ride AND -r.cents = abs(p.cents)
    QUALIFY row_number() OVER (
        PARTITION BY ride ORDER BY cents DESC, passenger_count DESC, trip_distance DESC,
            RatecodeID DESC, store_and_fwd_flag DESC, payment_type DESC, fare_amount DESC,
            extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC,
            improvement_surcharge DESC, total_amount DESC
    ) = 1
), {JUDGED_BRONZE_CTE.replace("FROM bronze_trips", "FROM settled")}
SELECT {INVENTORY_COLUMNS} FROM kept GROUP BY pickup_month
"""

# The two gold load queries omit surrogate keys, whose values are arbitrary.
FIRST_LOAD_WITHOUT_IDS = f"""
WITH {AIRPORT_FLAGS_CTE}
SELECT {_COPIED_TO_FACT}, pickup_hour, rate_code, payment_type,
    (dayofweek(pickup_date) + 1)::INT AS day_of_week, quarter(pickup_date)::INT AS quarter,
    payment_type = 'no_charge' AS is_cancellation,
    p.is_airport AS pickup_is_airport, d.is_airport AS dropoff_is_airport
FROM silver_trips
JOIN flags p ON p.location_id = pickup_location_id
JOIN flags d ON d.location_id = dropoff_location_id
"""

INCREMENTAL_LOAD_WITHOUT_IDS = f"""
SELECT {_COPIED_TO_FACT}, pickup_date AS dim_pickup_date, pickup_hour, rate_code, payment_type
FROM silver_trips WHERE {IS_NEW_DATE}
"""

GOLD_RELOAD_DATES = """
WITH earlier AS (
    SELECT pickup_date, count(*) AS n, sum(total_amount) AS amount FROM fact_trips GROUP BY ALL
), loaded AS (
    SELECT pickup_date, count(*) AS n, sum(total_amount) AS amount FROM silver_trips GROUP BY ALL
)
SELECT pickup_date,
    CASE WHEN loaded.n IS NULL THEN 'kept' WHEN earlier.n IS NULL THEN 'added'
        ELSE 'replaced' END AS action,
    coalesce(earlier.n, 0) AS trips_before, coalesce(loaded.n, earlier.n) AS trips,
    coalesce(loaded.amount, earlier.amount) AS revenue,
    coalesce(loaded.n, 0) AS fresh_ids, coalesce(loaded.n, 0) AS linked
FROM earlier FULL JOIN loaded USING (pickup_date)
"""

GOLD_LOAD_RESTART = f"""
SELECT pickup_date, count(*) AS trips, count(*) AS trip_ids, count(*) AS linked,
    sum(total_amount) AS revenue,
    (pickup_date NOT IN (SELECT pickup_date FROM dim_date))::BIGINT AS date_ids_added
FROM silver_trips WHERE {IS_NEW_DATE} GROUP BY pickup_date
"""

DIM_DATE_MERGE = """
SELECT DISTINCT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY d), d,
    year(d)::INT, month(d)::INT, day(d)::INT, (dayofweek(d) + 1)::INT, quarter(d)::INT, true
FROM (SELECT pickup_date AS d FROM silver_trips EXCEPT SELECT pickup_date FROM dim_date)
"""

DIM_LOOKUP_MERGE = " UNION ALL ".join(
    f"""
    SELECT DISTINCT '{table}' AS table_name, {member}::VARCHAR AS member, {key} AS member_id,
        {stored_flag}::BOOLEAN AS is_cancellation, false AS is_new
    FROM {table}
    UNION ALL
    SELECT '{table}', {member}::VARCHAR,
        (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {member}),
        {new_flag}, true
    FROM (SELECT {member} FROM silver_trips EXCEPT SELECT {member} FROM {table})
    """
    for table, key, member, stored_flag, new_flag in (
        ("dim_time", "time_id", "pickup_hour", "NULL", "NULL"),
        ("dim_rate_code", "rate_code_id", "rate_code", "NULL", "NULL"),
        (
            "dim_payment_type",
            "payment_type_id",
            "payment_type",
            "is_cancellation",
            "payment_type = 'no_charge'",
        ),
    )
)

DIM_LOCATION_MERGE = f"""
WITH {AIRPORT_FLAGS_CTE},
stored AS (SELECT location_id, bool_or(is_airport) AS was FROM dim_location GROUP BY ALL)
SELECT location_id, (was OR flags.is_airport) IS TRUE AS is_airport,
    CASE WHEN was IS NULL THEN 'added' WHEN flags.is_airport AND NOT was THEN 'flagged'
        ELSE 'kept' END AS action
FROM stored FULL JOIN flags USING (location_id)
"""

FACT_TRIP_NUMBERING = f"""
SELECT (SELECT coalesce(max(trip_id), 0) FROM fact_trips) + row_number() OVER (
        ORDER BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            total_amount
    ) AS trip_id,
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount
FROM silver_trips WHERE {IS_NEW_DATE}
"""

FACT_UPSERT = f"""
WITH {WINNING_UPDATES_CTE}
SELECT *, 'kept' AS action FROM fact_trips WHERE trip_id NOT IN (SELECT trip_id FROM winners)
UNION ALL
SELECT * EXCLUDE (update_id, revised_at),
    if(trip_id IN (SELECT trip_id FROM fact_trips), 'updated', 'inserted')
FROM winners
"""

DAILY_SUMMARY_REFRESH = f"""
WITH upserted AS ({FACT_UPSERT}),
touched AS (
    SELECT pickup_date FROM upserted WHERE action <> 'kept'
    UNION SELECT pickup_date FROM fact_trips SEMI JOIN fact_updates USING (trip_id)
)
SELECT pickup_date, pickup_location_id, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum(trip_distance) AS distance,
    sum(total_amount) AS revenue, sum(tip_amount) AS tips,
    last_day(pickup_date) IN (SELECT last_day(pickup_date) FROM touched) AS refreshed
FROM upserted GROUP BY pickup_date, pickup_location_id
"""

STAR_KEY_REPAIR = """
WITH dates AS (
    SELECT DISTINCT date_id AS id, min(date_id) OVER (PARTITION BY pickup_date) AS kept
    FROM dim_date
), times AS (
    SELECT DISTINCT time_id AS id, min(time_id) OVER (PARTITION BY pickup_hour) AS kept
    FROM dim_time
), rates AS (
    SELECT DISTINCT rate_code_id AS id, min(rate_code_id) OVER (PARTITION BY rate_code) AS kept
    FROM dim_rate_code
), payments AS (
    SELECT DISTINCT payment_type_id AS id,
        min(payment_type_id) OVER (PARTITION BY payment_type) AS kept
    FROM dim_payment_type
)
SELECT trip_id, d.kept AS date_id, t.kept AS time_id, r.kept AS rate_code_id,
    p.kept AS payment_type_id,
    (d.kept IS DISTINCT FROM f.date_id)::INT + (t.kept IS DISTINCT FROM f.time_id)::INT
        + (r.kept IS DISTINCT FROM f.rate_code_id)::INT
        + (p.kept IS DISTINCT FROM f.payment_type_id)::INT AS ids_changed
FROM fact_trips f
LEFT JOIN dates d ON d.id = f.date_id
LEFT JOIN times t ON t.id = f.time_id
LEFT JOIN rates r ON r.id = f.rate_code_id
LEFT JOIN payments p ON p.id = f.payment_type_id
"""

FACT_DUPLICATE_REMOVAL = f"""
WITH {LABELLED_FACT_CTE}
SELECT trip_id,
    min(trip_id) OVER (
        PARTITION BY {_COPIED_TO_FACT}, pickup_hour, rate_code, payment_type
    ) AS kept_trip_id,
    pickup_date, total_amount
FROM labelled QUALIFY trip_id > kept_trip_id
"""

BRONZE_TO_GOLD_MONTH = f"""
WITH {JUDGED_BRONZE_CTE},
silver AS (
    SELECT * FROM silver_trips WHERE strftime(pickup_date, '%Y-%m') <> '2019-01'
    UNION ALL SELECT * FROM kept WHERE strftime(pickup_date, '%Y-%m') = '2019-01'
)
SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, rate_code, payment_type,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM silver WHERE {IS_NEW_DATE} GROUP BY ALL
"""

REQUESTED_MONTHS_LOAD = f"""
WITH {JUDGED_BRONZE_CTE}, {REQUESTS_CTE},
months AS (
    SELECT year, month, count(*) AS requests FROM requests WHERE status = 'valid' GROUP BY ALL
)
SELECT year, month, requests, count(pickup_date) AS trips, count(DISTINCT pickup_date) AS days,
    count(DISTINCT pickup_location_id) AS zones, coalesce(sum(total_amount), 0) AS revenue
FROM months LEFT JOIN kept ON strftime(pickup_date, '%Y%m') = year || month
GROUP BY ALL
"""

SOURCE_FILES_TO_GOLD = f"""
WITH {DOWNLOADS_CTE}, {TYPED_RECORDS_CTE},
typed AS (
    SELECT year AS partition_0, month AS partition_1, typed_records.*
    FROM typed_records JOIN downloads USING (file_id) WHERE status = 'landed'
), {RULES_CTE}
SELECT pickup_date, rate_code, payment_type, count(*) AS trips, sum(trip_distance) AS distance,
    sum(total_amount) AS revenue, coalesce(sum(airport_fee), 0) AS airport_fees
FROM kept GROUP BY ALL
"""

# Each arrival month is evaluated as a separate lakehouse snapshot, using the downloads up to then.
FILE_ARRIVAL_LOAD = f"""
WITH {DOWNLOADS_CTE}, {TYPED_RECORDS_CTE},
arrivals AS (SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS arrival_month FROM named),
standing AS (
    SELECT arrival_month, file_id, year, month, fetched_at >= arrival_month AS is_new
    FROM named JOIN downloads USING (file_id, file_name)
    JOIN arrivals ON date_trunc('month', fetched_at) <= arrival_month
    WHERE well_named AND arrived
    QUALIFY row_number() OVER (
        PARTITION BY arrival_month, file_name ORDER BY fetched_at DESC, file_id DESC
    ) = 1
), typed AS (
    SELECT arrival_month, year AS partition_0, month AS partition_1, typed_records.*
    FROM typed_records JOIN standing USING (file_id)
), {RULES_CTE.replace("PARTITION BY partition_0", "PARTITION BY arrival_month, partition_0")},
loaded(arrival_month, year, month, trips, revenue) AS (
    SELECT arrival_month, partition_0, partition_1, count(*), sum(total_amount)
    FROM judged WHERE in_month AND len(broken) = 0 GROUP BY ALL
), landed AS (
    SELECT arrival_month, year, month, count(*) AS files, count(*) FILTER (is_new) AS new_files
    FROM standing GROUP BY ALL
)
SELECT landed.*, coalesce(loaded.trips, 0) AS trips, coalesce(loaded.revenue, 0) AS revenue,
    if(new_files > 0, coalesce(loaded.trips, 0), 0) AS fresh_ids
FROM landed LEFT JOIN loaded USING (arrival_month, year, month)
"""

FACT_VERSION_HISTORY = """
WITH versions AS (FROM fact_trips UNION ALL BY NAME (SELECT DISTINCT * FROM fact_updates))
SELECT trip_id, (row_number() OVER trip)::INT AS version_no, update_id, revised_at AS valid_from,
    lead(revised_at) OVER trip AS valid_to, lead(trip_id) OVER trip IS NULL AS is_current,
    * EXCLUDE (trip_id, update_id, revised_at)
FROM versions WINDOW trip AS (PARTITION BY trip_id ORDER BY revised_at NULLS FIRST, update_id)
"""

MONTH_WITHDRAWAL = """
WITH months AS (
    SELECT table_name, date_trunc('month', pickup_date)::DATE AS pickup_month, count(*) AS n,
        sum(total_amount) AS amount
    FROM (
        SELECT 'silver_trips' AS table_name, pickup_date, total_amount FROM silver_trips
        UNION ALL SELECT 'fact_trips', pickup_date, total_amount FROM fact_trips
    ) GROUP BY ALL
), stages AS (
    SELECT *, stage = 'withdrawn' AND pickup_month = '2018-09-01' AS is_out
    FROM (SELECT *, unnest(['withdrawn', 'restored']) AS stage FROM months)
)
SELECT stage, table_name, pickup_month, if(is_out, 0, n) AS trips,
    if(is_out, 0, amount) AS revenue, if(is_out, n, 0) AS set_aside
FROM stages
"""

CATALOG_REGISTER_LAYERS = """
SELECT table_name, partition_name, count(*) AS row_count
FROM (
    SELECT 'bronze_trips' AS table_name, partition_0 || '/' || partition_1 AS partition_name
    FROM bronze_trips
    UNION ALL SELECT 'silver_trips', strftime(pickup_date, '%Y/%m') FROM silver_trips
    UNION ALL SELECT 'fact_trips', strftime(pickup_date, '%Y-%m-%d') FROM fact_trips
    UNION ALL SELECT 'dim_date', 'all' FROM dim_date
    UNION ALL SELECT 'dim_time', 'all' FROM dim_time
    UNION ALL SELECT 'dim_location', 'all' FROM dim_location
    UNION ALL SELECT 'dim_rate_code', 'all' FROM dim_rate_code
    UNION ALL SELECT 'dim_payment_type', 'all' FROM dim_payment_type
) GROUP BY ALL
"""
