"""Independent DuckDB SQL reference queries used to verify the reports in tests."""

from farehouse.plans.queries_sql import LABELLED_FACT_CTE

_TRIPS_CTE = f"""{LABELLED_FACT_CTE},
rides AS (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM labelled),
timed AS (SELECT * FROM rides WHERE pickup_hour IS NOT NULL)"""

_DATED_CTE = """
dated AS (
    SELECT d.*, trip_distance, total_amount
    FROM fact_trips JOIN (SELECT DISTINCT * FROM dim_date) d USING (date_id)
)"""

PEAK_HOURS = f"""
WITH {_TRIPS_CTE}
SELECT pickup_hour, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount) AS revenue, count(*) / sum(count(*)) OVER () AS trip_share,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS demand_rank
FROM timed GROUP BY pickup_hour
"""

WEEKDAY_HOUR_DEMAND = f"""
WITH {_TRIPS_CTE},
slots AS (
    SELECT pickup_date, unnest(range(24))::INT AS pickup_hour
    FROM (SELECT DISTINCT pickup_date FROM fact_trips)
), counts AS (
    SELECT (dayofweek(pickup_date) + 1)::INT AS day_of_week, pickup_hour, count(trip_id) AS n
    FROM slots LEFT JOIN timed USING (pickup_date, pickup_hour) GROUP BY pickup_date, pickup_hour
), covered AS (
    SELECT *, 10 * count(*) OVER (PARTITION BY day_of_week, pickup_hour ORDER BY n)
        >= 9 * count(*) OVER (PARTITION BY day_of_week, pickup_hour) AS covers
    FROM counts
)
SELECT day_of_week, pickup_hour, count(*) AS days, sum(n)::BIGINT AS trips, avg(n) AS mean_trips,
    min(n) FILTER (covers) AS p90_trips, max(n) AS max_trips
FROM covered GROUP BY ALL
"""

ZONE_BEST_SHIFT = f"""
WITH {_TRIPS_CTE},
starts AS (
    SELECT pickup_location_id, h::INT AS h, count(*) AS trips,
        count(*) FILTER (pickup_hour = h) AS in_hour,
        count(*) FILTER ((pickup_hour - h + 24) % 24 < 8) AS in_shift
    FROM timed, range(24) hours(h) GROUP BY 1, 2
)
SELECT pickup_location_id, trips, first(h ORDER BY in_hour DESC, h) AS peak_hour,
    max(in_hour) AS peak_trips, first(h ORDER BY in_shift DESC, h) AS shift_start,
    max(in_shift) AS shift_trips, max(in_shift) / trips AS shift_share
FROM starts GROUP BY pickup_location_id, trips
"""

HOURLY_CONGESTION = f"""
WITH {_TRIPS_CTE},
paced AS (
    SELECT *, sum(trip_duration_minutes) OVER route / sum(trip_distance) OVER route AS pace
    FROM timed WHERE trip_distance > 0 AND trip_duration_minutes > 0
    WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
)
SELECT isodow(pickup_date) > 5 AS is_weekend, pickup_hour, count(*) AS trips,
    60 * sum(trip_distance) / sum(trip_duration_minutes) AS mph,
    sum(trip_duration_minutes) / sum(trip_distance * pace) AS delay_index
FROM paced GROUP BY ALL
"""

TRIPS_IN_PROGRESS = """
WITH spans AS (
    SELECT pickup_datetime, dropoff_datetime,
        unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR))
            AS hour_start
    FROM silver_trips WHERE dropoff_datetime > pickup_datetime
), pieces AS (
    SELECT hour_start, greatest(pickup_datetime, hour_start) AS began,
        least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS ended
    FROM spans
), crowded AS (
    SELECT *, (
        SELECT count(*) FROM pieces o
        WHERE o.hour_start = p.hour_start AND o.began <= p.began AND p.began < o.ended
    ) AS concurrent
    FROM pieces p
)
SELECT hour_start, count(*) AS trips, max(concurrent) AS peak_concurrent,
    sum(epoch_us(ended) - epoch_us(began)) / 6e7 AS busy_minutes
FROM crowded GROUP BY hour_start
"""

ZONE_VEHICLE_NEED = """
WITH moves AS (
    SELECT pickup_location_id AS location_id, pickup_datetime AS instant, 1 AS step
    FROM silver_trips
    UNION ALL SELECT dropoff_location_id, dropoff_datetime, -1 FROM silver_trips
), running AS (
    SELECT *, sum(step) OVER (PARTITION BY location_id, instant::DATE ORDER BY instant) AS excess
    FROM moves
)
SELECT location_id, instant::DATE AS service_date, count(*) FILTER (step = 1) AS departures,
    count(*) FILTER (step = -1) AS arrivals, (-sum(step))::BIGINT AS net_inflow,
    greatest(max(excess), 0)::BIGINT AS cabs_needed
FROM running GROUP BY ALL
"""

SEASONAL_TRENDS = f"""
WITH {_DATED_CTE}
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
        WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
    year, quarter, month, count(*) AS trips, count(DISTINCT pickup_date) AS days,
    sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance
FROM dated GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
"""

WEEKDAY_TRENDS = f"""
WITH {_DATED_CTE},
quarters AS (
    SELECT year, quarter, count(*) / count(DISTINCT pickup_date) AS usual FROM dated GROUP BY ALL
)
SELECT year, quarter, day_of_week, count(*) AS trips, count(DISTINCT pickup_date) AS days,
    sum(total_amount) AS revenue, trips / days AS trips_per_day,
    trips / days / any_value(usual) AS weekday_index
FROM dated JOIN quarters USING (year, quarter) GROUP BY year, quarter, day_of_week
"""

DAILY_MOVING_AVERAGE = """
WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM fact_trips
), daily AS (
    SELECT pickup_date, count(trip_id) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN fact_trips USING (pickup_date) GROUP BY ALL
)
SELECT *, avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS trips_mean_7,
    avg(trips) OVER (ORDER BY pickup_date ROWS 27 PRECEDING) AS trips_mean_28,
    sum(revenue) OVER (PARTITION BY year(pickup_date) ORDER BY pickup_date) AS revenue_ytd
FROM daily
"""

ZONE_MONTHLY_GROWTH = """
WITH counts AS (
    SELECT pickup_location_id, date_trunc('month', pickup_date)::DATE AS pickup_month,
        count(*) AS trips
    FROM fact_trips GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT sum(if(e.pickup_location_id = c.pickup_location_id, e.trips, 0)) FROM counts e
            WHERE e.pickup_month = c.pickup_month - INTERVAL 1 MONTH)::BIGINT AS previous_trips,
        (SELECT sum(if(e.pickup_location_id = c.pickup_location_id, e.trips, 0)) FROM counts e
            WHERE e.pickup_month = c.pickup_month - INTERVAL 12 MONTH)::BIGINT AS year_ago_trips
    FROM counts c
)
SELECT *, trips / nullif(previous_trips, 0) AS month_ratio,
    trips / nullif(year_ago_trips, 0) AS year_ratio
FROM compared
"""

UNUSUAL_DEMAND_DAYS = """
WITH daily AS (SELECT pickup_date, count(*) AS trips FROM fact_trips GROUP BY ALL),
compared AS (
    SELECT d.pickup_date, d.trips, count(*)::INT AS peers, median(p.trips) AS usual_trips
    FROM daily d JOIN daily p ON d.pickup_date - p.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, trips / usual_trips AS demand_ratio, if(trips > usual_trips, 'high', 'low') AS direction
FROM compared WHERE peers >= 4 AND (trips >= 1.5 * usual_trips OR trips <= 0.5 * usual_trips)
"""

POPULAR_ZONES = f"""
WITH {_TRIPS_CTE},
ends AS (
    SELECT pickup_month, 'pickup' AS trip_end, pickup_location_id AS location_id, total_amount
    FROM rides
    UNION ALL SELECT pickup_month, 'dropoff', dropoff_location_id, total_amount FROM rides
), totals AS (
    SELECT pickup_month, trip_end, location_id, count(*) AS trips, sum(total_amount) AS revenue
    FROM ends GROUP BY ALL
)
SELECT pickup_month, trip_end,
    (row_number() OVER (same_end ORDER BY trips DESC, location_id))::INT AS position,
    location_id, trips, trips / sum(trips) OVER same_end AS trip_share, revenue,
    (SELECT bool_or(is_airport) FROM dim_location l WHERE l.location_id = t.location_id)
        AS is_airport
FROM totals t WINDOW same_end AS (PARTITION BY pickup_month, trip_end) QUALIFY position <= 10
"""

AIRPORT_TRIPS = f"""
WITH {_TRIPS_CTE},
airports AS (SELECT location_id FROM dim_location WHERE is_airport),
kinds AS (
    SELECT *, ['none', 'from', 'to', 'between'][
        1 + (pickup_location_id IN (FROM airports))::INT
            + 2 * (dropoff_location_id IN (FROM airports))::INT
    ] AS trip_kind
    FROM rides
)
SELECT pickup_month, trip_kind, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(total_amount) AS revenue, sum(coalesce(airport_fee, 0)) AS airport_fees,
    avg(trip_distance) AS mean_distance, avg(trip_duration_minutes) AS mean_minutes
FROM kinds GROUP BY pickup_month, trip_kind
"""

ROUTE_MATRIX = """
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
    (SELECT count(*) FROM fact_trips r WHERE r.pickup_location_id = f.dropoff_location_id
        AND r.dropoff_location_id = f.pickup_location_id) AS reverse_trips,
    avg(trip_distance) AS mean_distance, quantile_cont(fare_amount, 0.5) AS median_fare,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM fact_trips f GROUP BY pickup_location_id, dropoff_location_id
"""

ZONE_TOP_DESTINATIONS = f"""
WITH {_TRIPS_CTE},
counts AS (
    SELECT pickup_location_id, pickup_hour // 6 * 6 AS period_start, dropoff_location_id,
        count(*) AS trips
    FROM timed WHERE pickup_location_id <> dropoff_location_id GROUP BY ALL
)
SELECT pickup_location_id, period_start,
    (row_number() OVER (origin ORDER BY trips DESC, dropoff_location_id))::INT AS position,
    dropoff_location_id, trips, trips / sum(trips) OVER origin AS trip_share
FROM counts WINDOW origin AS (PARTITION BY pickup_location_id, period_start) QUALIFY position <= 3
"""

ZONE_REVENUE_CONCENTRATION = """
WITH earnings AS (
    SELECT pickup_location_id, sum(round(total_amount * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM fact_trips GROUP BY ALL HAVING revenue_cents > 0
)
SELECT *, (row_number() OVER ranking)::INT AS position,
    revenue_cents / sum(revenue_cents) OVER () AS revenue_share,
    sum(revenue_cents) OVER ranking / sum(revenue_cents) OVER () AS cumulative_share,
    5 * (sum(revenue_cents) OVER ranking - revenue_cents) < 4 * sum(revenue_cents) OVER ()
        AS is_core
FROM earnings WINDOW ranking AS (ORDER BY revenue_cents DESC, pickup_location_id)
"""

REVENUE_BY_RATE = f"""
WITH {LABELLED_FACT_CTE}
SELECT rate_code, count(*) AS trips, sum(fare_amount) AS fares, sum(tip_amount) AS tips,
    sum(coalesce(tolls_amount, 0)) AS tolls,
    sum(list_sum([0, extra, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee]))
        AS surcharges,
    sum(total_amount) AS revenue, avg(fare_amount) AS mean_fare,
    fares / nullif(sum(trip_distance), 0) AS fare_per_mile,
    revenue / nullif((SELECT sum(total_amount) FROM fact_trips), 0) AS revenue_share
FROM labelled GROUP BY rate_code
"""

FARE_BY_DISTANCE_BAND = f"""
WITH {LABELLED_FACT_CTE}
SELECT rate_code,
    list_max([start FOR start IN [0, 1, 2, 5, 10, 20] IF start <= trip_distance]) AS band_from,
    count(*) AS trips, avg(fare_amount) AS mean_fare, median(fare_amount) AS median_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM labelled WHERE trip_distance > 0 AND rate_code IS NOT NULL GROUP BY 1, 2
"""

REVENUE_CUBE = f"""
WITH {_TRIPS_CTE}
SELECT grouping(pickup_month) = 0 AS by_month, grouping(rate_code) = 0 AS by_rate,
    grouping(payment_type) = 0 AS by_payment, pickup_month, rate_code, payment_type,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips,
    count(DISTINCT pickup_location_id) AS pickup_zones
FROM rides GROUP BY CUBE (pickup_month, rate_code, payment_type) HAVING count(*) > 0
"""

ROUTE_OVERCHARGES = f"""
WITH {LABELLED_FACT_CTE},
centred AS (
    SELECT trip_id, pickup_location_id, dropoff_location_id, rate_code,
        round(fare_amount * 100)::BIGINT AS fare_cents, count(*) OVER alike AS route_trips,
        median(fare_cents) OVER alike AS median_cents
    FROM labelled WHERE rate_code IS NOT NULL
    WINDOW alike AS (PARTITION BY pickup_location_id, dropoff_location_id, rate_code)
)
SELECT *, median(abs(fare_cents - median_cents))
    OVER (PARTITION BY pickup_location_id, dropoff_location_id, rate_code) AS mad_cents
FROM centred
QUALIFY route_trips >= 5 AND fare_cents > greatest(1.5 * median_cents, median_cents + 5 * mad_cents)
"""

PAYMENT_MIX = f"""
WITH {_TRIPS_CTE}
SELECT pickup_month, payment_type, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(total_amount) AS revenue, avg(total_amount) AS mean_total, avg(tip_amount) AS mean_tip
FROM rides GROUP BY pickup_month, payment_type
"""

CANCELLATION_RATE = f"""
WITH {LABELLED_FACT_CTE}
SELECT pickup_location_id, count(*) AS trips, count(*) FILTER (is_cancellation) AS cancellations,
    avg(is_cancellation::INT) AS cancellation_rate,
    sum(if(is_cancellation, fare_amount, 0)) AS cancelled_fares,
    cancellation_rate / nullif((SELECT avg(is_cancellation::INT) FROM labelled), 0) AS rate_ratio
FROM labelled WHERE is_cancellation IS NOT NULL GROUP BY pickup_location_id
"""

CARD_TIP_DISTRIBUTION = f"""
WITH {_TRIPS_CTE},
cards AS (
    SELECT pickup_hour, round(fare_amount * 100)::BIGINT AS fare,
        round(tip_amount * 100)::BIGINT AS tip
    FROM timed WHERE payment_type = 'credit_card' AND fare > 0 AND tip >= 0
)
SELECT pickup_hour, least(100 * tip // fare // 5 * 5, 50)::INT AS tip_band, count(*) AS trips,
    count(*) FILTER (tip = 0) AS untipped, sum(tip)::BIGINT AS tip_cents,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS trip_share
FROM cards GROUP BY pickup_hour, tip_band
"""

APPROX_HEAVY_ROUTES = """
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips_estimate,
    (SELECT count(*) FROM fact_trips) AS all_trips
FROM fact_trips GROUP BY pickup_location_id, dropoff_location_id
HAVING 500 * count(*) >= (SELECT count(*) FROM fact_trips)
"""

ZONE_DISTRICTS = """
WITH RECURSIVE exchanges AS (
    SELECT a, b, count(*) AS n FROM (
        SELECT pickup_location_id AS a, dropoff_location_id AS b FROM fact_trips
        UNION ALL SELECT dropoff_location_id, pickup_location_id FROM fact_trips
    ) GROUP BY ALL
), partners AS (
    SELECT a AS location_id, first(b ORDER BY n DESC, b) FILTER (a <> b) AS partner_id
    FROM exchanges GROUP BY a
), bonds AS (
    SELECT location_id AS a, partner_id AS b FROM partners
    UNION SELECT partner_id, location_id FROM partners
), reached AS (
    SELECT location_id, location_id AS other FROM partners
    UNION SELECT location_id, b FROM reached JOIN bonds ON a = other AND b IS NOT NULL
)
SELECT location_id, partner_id, min(other) AS district_id, count(*) AS district_zones
FROM partners JOIN reached USING (location_id) GROUP BY ALL
"""
