"""DuckDB reference queries used by the tests to verify the final output of each stream."""

from farehouse.plans.queries_sql import (
    AIRPORT_FLAGS_CTE,
    DOWNLOADS_CTE,
    JUDGED_BRONZE_CTE,
    WINNING_UPDATES_CTE,
)

STREAM_LANDING = f"""
WITH {DOWNLOADS_CTE}
SELECT coalesce(status, 'unknown_file') AS status, year, month, count(DISTINCT file_id) AS files,
    count(*) AS records
FROM source_rows LEFT JOIN downloads USING (file_id) GROUP BY ALL
"""

STREAM_TRIP_DEDUP = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS records,
    sum(if(isfinite(trip_distance), trip_distance, 0)) AS distance
FROM (SELECT DISTINCT * EXCLUDE (partition_0, partition_1) FROM bronze_trips) GROUP BY ALL
"""

STREAM_BRONZE_TO_SILVER = f"WITH {JUDGED_BRONZE_CTE} SELECT * FROM kept"

STREAM_SILVER_TO_GOLD = f"""
WITH {AIRPORT_FLAGS_CTE}
SELECT pickup_date, rate_code, payment_type, count(*) AS trips, count(*) AS trip_ids,
    count(DISTINCT pickup_hour) AS hours, sum(total_amount) AS revenue,
    count(*) FILTER (is_airport) AS airport_pickups
FROM silver_trips JOIN flags ON location_id = pickup_location_id GROUP BY ALL
"""

STREAM_FACT_UPSERT = f"""
WITH {WINNING_UPDATES_CTE} SELECT * EXCLUDE (update_id, revised_at), update_id FROM winners
"""

STREAM_ZONE_HOURLY_DEMAND = """
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS revenue,
    count(*) FILTER (payment_type = 'no_charge') AS cancellations
FROM silver_trips GROUP BY ALL
"""

STREAM_SLIDING_REVENUE = """
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, dropoff_datetime) - to_hours(back) AS window_start
    FROM silver_trips, unnest([0, 6, 12, 18]) AS shifts(back)
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, rate_code, count(*) AS trips,
    sum(total_amount) AS revenue, avg(fare_amount) AS mean_fare, max(fare_amount) AS max_fare
FROM windows GROUP BY window_start, rate_code
"""

STREAM_ZONE_BUSY_SPELLS = """
WITH pauses AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM silver_trips WINDOW in_time AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
), spells AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM pauses
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup, count(*) AS trips, sum(total_amount) AS revenue
FROM spells GROUP BY pickup_location_id, spell HAVING count(*) > 1
"""
