"""Independent DuckDB SQL reference implementations of the checks and audits, used in tests."""

from farehouse import schemas
from farehouse.plans.queries_sql import (
    CELLS_CTE,
    DOWNLOADS_CTE,
    FIELDS_CTE,
    INVENTORY_COLUMNS,
    JUDGED_BRONZE_CTE,
    LABELLED_FACT_CTE,
    REQUESTS_CTE,
    RULES_CTE,
    TYPED_RECORDS_CTE,
    WINNING_UPDATES_CTE,
)

COLUMN_NAME_NORMALIZATION = f"""
WITH {FIELDS_CTE}
SELECT file_id, position, source_name, column_name,
    count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clash
FROM named_fields
"""

SOURCE_SCHEMA_CHECK = f"""
WITH {FIELDS_CTE},
expected(column_name, expected_type, required) AS (VALUES
    ('vendor_id', 'bigint', false), ('pickup_datetime', 'timestamp', true),
    ('dropoff_datetime', 'timestamp', true), ('passenger_count', 'double', true),
    ('trip_distance', 'double', true), ('rate_code', 'double', true),
    ('store_and_fwd_flag', 'string', false), ('pickup_location_id', 'bigint', true),
    ('dropoff_location_id', 'bigint', true), ('payment_type', 'bigint', true),
    ('fare_amount', 'double', true), ('extra', 'double', false), ('mta_tax', 'double', false),
    ('tip_amount', 'double', true), ('tolls_amount', 'double', false),
    ('improvement_surcharge', 'double', false), ('total_amount', 'double', true),
    ('congestion_surcharge', 'double', false), ('airport_fee', 'double', false),
    ('cbd_congestion_fee', 'double', false)
)
SELECT file_id, column_name, if(required, 'missing_required', 'missing_optional') AS finding
FROM source_files f, expected e
WHERE fields IS NOT NULL AND NOT EXISTS (
    FROM named_fields n WHERE n.file_id = f.file_id AND n.column_name = e.column_name
)
UNION SELECT file_id, column_name, 'unexpected'
    FROM named_fields ANTI JOIN expected USING (column_name)
UNION SELECT file_id, column_name, 'retyped'
    FROM named_fields JOIN expected USING (column_name) WHERE dtype IS DISTINCT FROM expected_type
UNION SELECT file_id, column_name, 'clash' FROM named_fields GROUP BY 1, 2 HAVING count(*) > 1
"""

CAST_FAILURE_COUNTS = f"""
WITH {CELLS_CTE},
verdicts AS (
    SELECT *, text <> '' AND CASE reading WHEN 'as_time' THEN as_time IS NULL
        WHEN 'as_double' THEN as_double IS NULL WHEN 'as_bigint' THEN as_bigint IS NULL
        ELSE as_int IS NULL END AS failed
    FROM read_cells
)
SELECT file_id, column_name, count(*) AS records, count(*) FILTER (text <> '') AS present,
    count(*) FILTER (failed) AS failures, min(row_no) FILTER (failed) AS first_row_no,
    arg_min(cell, row_no) FILTER (failed) AS first_value
FROM verdicts GROUP BY ALL HAVING failures > 0
"""

RUN_REQUEST_VALIDATION = f"""
WITH {REQUESTS_CTE}
SELECT run_id, year, month, status,
    CASE WHEN status = 'valid' THEN (
        SELECT count(*) FROM bronze_trips WHERE partition_0 = year AND partition_1 = month
    ) END AS bronze_rows,
    status = 'valid'
        AND row_number() OVER (PARTITION BY year, month ORDER BY requested_at, run_id) > 1
        AS is_repeat
FROM requests
"""

PARTITION_MONTH_AUDIT = """
WITH months AS (
    SELECT partition_0, partition_1,
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS records
    FROM bronze_trips GROUP BY ALL
), compared AS (
    SELECT *, TRY_CAST(partition_0 || '-' || partition_1 || '-01' AS DATE) AS filed FROM months
)
SELECT partition_0, partition_1, pickup_month,
    CASE WHEN NOT (partition_0 SIMILAR TO '[0-9]{4}' AND partition_1 SIMILAR TO '0[1-9]|1[0-2]')
        THEN 'bad_partition'
        WHEN pickup_month IS NULL THEN 'no_pickup' WHEN pickup_month < filed THEN 'late'
        WHEN pickup_month > filed THEN 'early' ELSE 'in_place' END AS placement,
    records, records / sum(records) OVER (PARTITION BY partition_0, partition_1) AS share
FROM compared
"""

_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT partition_0, partition_1, '{name}' AS column_name, count(*) AS records,
        count(*) - count(raw) AS null_values, count(raw) - count(v) AS non_finite,
        count(*) FILTER (v < 0) AS negatives, count(DISTINCT v) AS distinct_values,
        min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (
        SELECT partition_0, partition_1, {name} AS raw, CASE WHEN isfinite(raw) THEN raw END AS v
        FROM bronze_trips
    ) GROUP BY partition_0, partition_1
    """
    for name in (
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "total_amount",
        *_CHARGES,
    )
)

_HAS_TIMES_AND_ZONES = """tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"""

BRONZE_RESENT_TRIPS = f"""
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id, count(*) AS records,
    count(DISTINCT (
        passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, payment_type, total_amount,
        {", ".join(_CHARGES)}
    )) AS versions,
    count(DISTINCT (partition_0, partition_1)) AS partition_count,
    min(total_amount) FILTER (isfinite(total_amount)) AS min_total,
    max(total_amount) FILTER (isfinite(total_amount)) AS max_total
FROM bronze_trips WHERE {_HAS_TIMES_AND_ZONES} GROUP BY ALL HAVING records > 1
"""

FARE_REVERSAL_MATCHING = f"""
WITH amounts AS (
    SELECT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)
            ::VARCHAR AS ride,
        tpep_pickup_datetime::DATE AS pickup_date,
        TRY_CAST(round(total_amount * 100) AS BIGINT) AS cents
    FROM bronze_trips WHERE {_HAS_TIMES_AND_ZONES} AND abs(total_amount) < 1e9
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY ride, cents) AS turn FROM amounts
)
SELECT r.pickup_date, count(*) AS reversals, count(c.cents) AS matched,
    coalesce(sum(c.cents), 0)::BIGINT AS matched_cents,
    coalesce(sum(-r.cents) FILTER (c.cents IS NULL), 0)::BIGINT AS unmatched_cents
FROM queued r LEFT JOIN queued c ON c.ride = r.ride AND c.cents = -r.cents AND c.turn = r.turn
WHERE r.cents < 0 GROUP BY ALL
"""

FARE_TOTAL_AUDIT = f"""
WITH gaps AS (
    SELECT partition_0, partition_1, VendorID AS vendor_id,
        round(total_amount * 100) - list_sum([
            if(abs(charge) < 1e9, round(charge * 100), 0) FOR charge IN [{", ".join(_CHARGES)}]
        ]) AS gap
    FROM bronze_trips WHERE abs(total_amount) < 1e9
)
SELECT partition_0, partition_1, vendor_id, count(*) AS checked,
    count(*) FILTER (gap = 0) AS balanced, count(*) FILTER (gap > 0) AS too_high,
    count(*) FILTER (gap < 0) AS too_low, sum(gap)::BIGINT AS net_gap_cents,
    sum(abs(gap))::BIGINT AS gross_gap_cents
FROM gaps GROUP BY ALL
"""

SILVER_STAGE_COUNTS = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT partition_0, partition_1, count(*) AS rows_read,
    count(*) FILTER (time_ordered) AS time_ordered, count(*) FILTER (complete) AS complete,
    count(*) FILTER (in_month) AS in_month, count(*) FILTER (in_month AND len(broken) = 0) AS kept
FROM judged GROUP BY ALL
"""

_RULES = (
    "distance fare tip total passengers payment fare_bound rate_code duration".split()
)
_VERDICTS = ", ".join(
    f"list_contains(broken, '{rule}') AS fails_{rule}" for rule in _RULES
)

SILVER_RULE_VERDICTS = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT partition_0, partition_1, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, fare_amount,
    stddev_samp(fare_amount) OVER (PARTITION BY partition_0, partition_1, pickup_location_id)
        AS fare_stddev,
    bound AS fare_upper_bound, {_VERDICTS}
FROM judged WHERE in_month
"""

SILVER_REJECT_COUNTS = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT partition_0, partition_1, rule_name, count(*) AS candidates,
    count(*) FILTER (list_contains(broken, rule_name)) AS failed,
    count(*) FILTER (broken = [rule_name]) AS failed_alone
FROM judged, unnest({_RULES}) AS rules(rule_name)
WHERE in_month GROUP BY ALL
"""

ZONE_FARE_BOUNDS = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_location_id,
    count(*) AS candidates, count(fare_amount) AS fares, avg(fare_amount) AS fare_mean,
    stddev_samp(fare_amount) AS fare_stddev, max(bound) AS fare_upper_bound,
    count(*) FILTER (fare_amount > bound) AS outliers
FROM judged WHERE in_month GROUP BY ALL
"""

ITERATED_FARE_BOUNDS = f"""
WITH RECURSIVE {JUDGED_BRONZE_CTE},
trimmed AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_location_id,
        0 AS step, list(fare_amount) AS remaining
    FROM staged WHERE in_month AND fare_amount IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
    UNION ALL
    SELECT pickup_month, pickup_location_id, step + 1,
        list_filter(remaining, lambda fare: fare <= bound)
    FROM (SELECT *, list_avg(remaining) + 3 * list_stddev_samp(remaining) AS bound FROM trimmed)
    WHERE list_max(remaining) > greatest(bound, list_min(remaining))
), bounds AS (
    SELECT *, if(list_min(remaining) = list_max(remaining), remaining[1],
        list_avg(remaining) + 3 * list_stddev_samp(remaining)) AS bound
    FROM trimmed
)
SELECT pickup_month, pickup_location_id, max(len(remaining)) AS fares, min(len(remaining)) AS kept,
    max(step) AS rounds, arg_min(bound, step) AS first_bound, arg_max(bound, step) AS final_bound
FROM bounds GROUP BY ALL
"""

SILVER_MONTHS = f"SELECT {INVENTORY_COLUMNS} FROM silver_trips GROUP BY pickup_month"

AIRPORT_FEE_EVIDENCE = """
WITH starts AS (
    SELECT pickup_location_id AS location_id, count(*) AS n, count(*) FILTER (airport_fee > 0) AS k
    FROM silver_trips GROUP BY ALL
), ends AS (
    SELECT dropoff_location_id AS location_id, count(*) AS n, count(*) FILTER (airport_fee > 0) AS k
    FROM silver_trips GROUP BY ALL
)
SELECT location_id, coalesce(starts.n, 0) AS pickups, coalesce(starts.k, 0) AS fee_pickups,
    coalesce(ends.n, 0) AS dropoffs, coalesce(ends.k, 0) AS fee_dropoffs,
    fee_pickups > 0 AS flagged_by_pickup, fee_dropoffs > 0 AS flagged_by_dropoff,
    (fee_pickups + fee_dropoffs) / (pickups + dropoffs) AS fee_share
FROM starts FULL JOIN ends USING (location_id)
"""

SILVER_GOLD_RECONCILIATION = """
WITH s AS (
    SELECT pickup_date, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
        trip_duration_minutes, fare_amount, tip_amount, total_amount
    FROM silver_trips
), f AS (
    SELECT pickup_date, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
        trip_duration_minutes, fare_amount, tip_amount, total_amount
    FROM fact_trips
), sides AS (
    SELECT pickup_date, 'silver' AS side FROM s
    UNION ALL SELECT pickup_date, 'fact' FROM f
    UNION ALL SELECT pickup_date, 'silver only' FROM (FROM s EXCEPT ALL FROM f)
    UNION ALL SELECT pickup_date, 'fact only' FROM (FROM f EXCEPT ALL FROM s)
)
SELECT pickup_date, count(*) FILTER (side = 'silver') AS silver_rows,
    count(*) FILTER (side = 'fact') AS fact_rows,
    count(*) FILTER (side = 'silver only') AS only_in_silver,
    count(*) FILTER (side = 'fact only') AS only_in_fact,
    CASE WHEN fact_rows = 0 THEN 'not_loaded' WHEN silver_rows = 0 THEN 'not_in_silver'
        WHEN only_in_silver + only_in_fact = 0 THEN 'equal' ELSE 'different' END AS status
FROM sides GROUP BY pickup_date
"""

FACT_DATE_GAPS = """
WITH gaps AS (
    SELECT pickup_date + 1 AS gap_start,
        lead(pickup_date) OVER (ORDER BY pickup_date) - 1 AS gap_end
    FROM (SELECT DISTINCT pickup_date FROM fact_trips) QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS days,
    count(DISTINCT pickup_date) AS silver_days, count(pickup_date) AS silver_rows
FROM gaps LEFT JOIN silver_trips ON pickup_date BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
"""

GOLD_LOAD_STATE = """
WITH states AS (
    SELECT 'fact_trips' AS table_name, count(*) AS row_count, max(trip_id) AS max_id,
        max(pickup_date) AS last_date
    FROM fact_trips
    UNION ALL SELECT 'dim_date', count(*), max(date_id), max(pickup_date) FROM dim_date
    UNION ALL SELECT 'dim_time', count(*), max(time_id), NULL FROM dim_time
    UNION ALL SELECT 'dim_location', count(*), max(location_id), NULL FROM dim_location
    UNION ALL SELECT 'dim_rate_code', count(*), max(rate_code_id), NULL FROM dim_rate_code
    UNION ALL SELECT 'dim_payment_type', count(*), max(payment_type_id), NULL FROM dim_payment_type
), skipping AS (
    SELECT *, CASE WHEN table_name IN ('fact_trips', 'dim_date')
        THEN (SELECT count(*) FROM silver_trips WHERE pickup_date <= last_date) END AS skipped
    FROM states
)
SELECT table_name, row_count, coalesce(max_id, 0) AS max_id, last_date,
    (SELECT count(*) FROM silver_trips) - skipped AS silver_after, skipped AS silver_skipped
FROM skipping
"""

STAR_INTEGRITY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS fact_column,
        (SELECT count(*) FROM fact_trips WHERE {column} IS NULL) AS null_refs,
        count({column}) AS orphan_refs, count(DISTINCT {column}) AS orphan_ids,
        (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
            AS repeated_rows,
        (SELECT count(*) FROM (
            SELECT {natural_key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1
        )) AS conflicting_members
    FROM fact_trips WHERE {column} NOT IN (SELECT {primary_key} FROM {table})
    """
    for column, table, primary_key, natural_key in (
        ("date_id", "dim_date", "date_id", "pickup_date"),
        ("time_id", "dim_time", "time_id", "pickup_hour"),
        ("pickup_location_id", "dim_location", "location_id", "location_id"),
        ("dropoff_location_id", "dim_location", "location_id", "location_id"),
        ("rate_code_id", "dim_rate_code", "rate_code_id", "rate_code"),
        ("payment_type_id", "dim_payment_type", "payment_type_id", "payment_type"),
    )
)

FACT_PREVIEW = f"""
WITH {LABELLED_FACT_CTE}
SELECT (row_number() OVER (ORDER BY trip_id))::INT AS position, trip_id, pickup_date, pickup_hour,
    pickup_location_id, dropoff_location_id, rate_code, payment_type, total_amount
FROM labelled QUALIFY position <= 5
"""

DOWNLOAD_RETRY_LIST = f"""
WITH {DOWNLOADS_CTE}
SELECT file_name, year, month, count(*) OVER (PARTITION BY file_name) AS attempts,
    fetched_at AS last_fetched_at, http_status AS last_http_status, url AS last_url
FROM downloads JOIN source_files USING (file_id)
WHERE status = 'download_failed'
    AND file_name NOT IN (SELECT file_name FROM downloads WHERE status = 'landed')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, file_id DESC) = 1
"""

_OUTCOME = """CASE WHEN NOT time_ordered THEN 'time_order' WHEN NOT complete THEN 'missing_key'
    WHEN NOT in_month THEN 'wrong_month' ELSE coalesce(broken[1], 'kept') END AS outcome"""

LANDED_FILE_YIELD = f"""
WITH {DOWNLOADS_CTE}, {TYPED_RECORDS_CTE},
typed AS (
    SELECT year AS partition_0, month AS partition_1, typed_records.*
    FROM typed_records JOIN downloads USING (file_id) WHERE status = 'landed'
), {RULES_CTE}
SELECT file_id, {_OUTCOME}, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM judged GROUP BY file_id, outcome
"""

SILVER_REVENUE_BRIDGE = f"""
WITH {JUDGED_BRONZE_CTE}
SELECT partition_0, partition_1, {_OUTCOME}, count(*) AS records,
    coalesce(sum(TRY_CAST(round(total_amount * 100) AS DECIMAL(38, 0))), 0) AS cents,
    coalesce(sum(total_amount), 0) AS revenue
FROM judged GROUP BY ALL
"""

_BAND = "list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20, 50, 100] IF edge <= {}])"
_DRIFTING_VALUES = " UNION ALL ".join(
    f"SELECT date_trunc('month', pickup_datetime)::DATE, '{name}', {expr} "
    "FROM staged WHERE in_month"
    for name, expr in {
        "trip_distance": _BAND.format("trip_distance"),
        "trip_duration_minutes": _BAND.format("minutes"),
        **{
            name: _BAND.format(name)
            for name in (*schemas.AMOUNTS.names, "cbd_congestion_fee")
        },
        "passenger_count": "passenger_count",
        "rate_code": "TRY_CAST(trunc(rate_code) AS BIGINT)",
        "payment_type": "TRY_CAST(payment_type AS INT)",
        "pickup_hour": "hour(pickup_datetime)",
        "pickup_location_id": "pickup_location_id",
        "dropoff_location_id": "dropoff_location_id",
    }.items()
)

BRONZE_MONTH_DRIFT = f"""
WITH {JUDGED_BRONZE_CTE},
observed(pickup_month, column_name, value) AS ({_DRIFTING_VALUES}),
counts AS (SELECT *, count(*) AS n FROM observed GROUP BY ALL),
sizes AS (SELECT pickup_month, column_name, count(*) AS size FROM observed GROUP BY ALL),
changes AS (
    SELECT a.pickup_month, a.column_name, a.size AS trips, b.size AS trips_before, c.value,
        sum(if(c.pickup_month = a.pickup_month, n, 0)) / a.size
            - sum(if(c.pickup_month = b.pickup_month, n, 0)) / b.size AS change
    FROM sizes a
    JOIN sizes b ON b.column_name = a.column_name
        AND b.pickup_month = a.pickup_month - INTERVAL 1 MONTH
    JOIN counts c ON c.column_name = a.column_name
        AND c.pickup_month IN (a.pickup_month, b.pickup_month)
    GROUP BY a.pickup_month, a.column_name, a.size, b.size, c.value
)
SELECT pickup_month, column_name, trips, trips_before,
    sum(abs(change)) OVER (PARTITION BY pickup_month, column_name) / 2 AS shifted_share,
    value AS top_value, change AS top_change
FROM changes
QUALIFY row_number() OVER (
    PARTITION BY pickup_month, column_name ORDER BY abs(change) DESC, value DESC
) = 1
"""

_NET_CHANGE = "sum(coalesce(w.{0}, 0) - coalesce(f.{0}, 0))"

FACT_UPDATE_IMPACT = f"WITH {WINNING_UPDATES_CTE} " + " UNION ALL ".join(f"""
    SELECT date_trunc('month', f.pickup_date)::DATE AS pickup_month, '{name}' AS column_name,
        count(*) AS trips, count(*) - count(w.{name}) AS erased,
        {_NET_CHANGE.format(name) if name in schemas.AMOUNTS.names else "NULL"} AS net_change
    FROM fact_trips f JOIN winners w USING (trip_id)
    WHERE f.{name} IS DISTINCT FROM w.{name} GROUP BY pickup_month
    """ for name in schemas.FACT_TRIPS.names[1:])
