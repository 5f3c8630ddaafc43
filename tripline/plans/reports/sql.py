"""DuckDB reference queries that produce the expected results for the report tests."""

from tripline.plans.reports.revenue import (
    GREEN_CHARGE_COLUMNS,
    LOCATION_REVENUE_COLUMNS,
)
from tripline.plans.sql_parts import ALL_TRIPS, METERED_TRIPS, round_money

_MONTHLY_SUMS = ", ".join(
    f"sum({column}) AS {name}" for name, column in LOCATION_REVENUE_COLUMNS.items()
)

MONTHLY_LOCATION_REVENUE = f"""
SELECT pulocationid AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service AS service_type, {_MONTHLY_SUMS},
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM {METERED_TRIPS} GROUP BY ALL
"""

HOURLY_REVENUE_COMPARISON = f"""
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, locationid AS location_id,
       sum(total_amount) FILTER (service = 'green') AS green_amount,
       nullif(count(*) FILTER (service = 'green'), 0) AS green_number_records,
       sum(total_amount) FILTER (service = 'yellow') AS yellow_amount,
       nullif(count(*) FILTER (service = 'yellow'), 0) AS yellow_number_records,
       borough, zone, service_zone
FROM {METERED_TRIPS} JOIN taxi_zones ON locationid = pulocationid
WHERE pickup_datetime >= '2020-01-01' GROUP BY ALL
"""

HOURLY_REVENUE_CUSTOM_REDUCE = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, pulocationid AS location_id,
       sum(total_amount) AS revenue, count(*) AS trips
FROM green_trips WHERE lpep_pickup_datetime >= '2020-01-01' GROUP BY ALL
"""

DAILY_VOLUME_CALENDAR = f"""
SELECT *, revenue::DOUBLE / nullif(trips, 0) AS revenue_per_trip,
       (sum(trips) OVER so_far)::BIGINT AS running_trips,
       sum(revenue) OVER so_far AS running_revenue
FROM (
    SELECT calendar.service, trip_date, count(pickup_datetime) AS trips,
           coalesce(sum({round_money("total_amount")}), 0) AS revenue
    FROM (
        SELECT unnest(['green', 'yellow']) AS service, DATE '2019-01-01' + n::INT AS trip_date
        FROM range(731) AS numbers(n)
    ) calendar
    LEFT JOIN {METERED_TRIPS} trip
           ON trip.service = calendar.service AND pickup_datetime::DATE = trip_date
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY service ORDER BY trip_date)
"""

MONTHLY_CHARGES_UNPIVOT = "UNION ALL".join(f"""
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, '{charge}' AS charge,
           count({charge}) AS filled, sum({round_money(charge)}) AS amount
    FROM green_trips GROUP BY 1
    """ for charge in GREEN_CHARGE_COLUMNS)

TOP_ROUTES = """
SELECT row_number() OVER (ORDER BY trips DESC, pu_do_pair) AS place, *
FROM (
    SELECT origin.zone || ' / ' || goal.zone AS pu_do_pair, count(*) AS trips
    FROM fhv_trips
    LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones goal ON goal.locationid = dolocationid
    WHERE file_layout = 'fhvhv' GROUP BY ALL
)
QUALIFY place <= 5
"""

BUSIEST_DISPATCH_BASES = """
SELECT file_layout,
       row_number() OVER (PARTITION BY file_layout ORDER BY count(*) DESC, dispatching_base_num)
           AS place,
       dispatching_base_num, count(*) AS trips
FROM fhv_trips GROUP BY file_layout, dispatching_base_num QUALIFY place <= 5
"""

RAREST_PICKUP_ZONES = """
SELECT row_number() OVER (ORDER BY count(*), zone) AS place, zone, count(*) AS trip_count
FROM yellow_trips JOIN taxi_zones ON locationid = pulocationid GROUP BY zone QUALIFY place <= 5
"""

LONGEST_TRIP_DAYS = f"""
WITH trips AS (
    SELECT *, pickup_datetime::DATE AS pickup_date,
           date_diff('second', pickup_datetime, dropoff_datetime) AS duration
    FROM {ALL_TRIPS} WHERE pickup_datetime IS NOT NULL
), lengths AS (
    SELECT 'fhvhv_minutes' AS measure, pickup_date, duration / 60 AS length
    FROM trips WHERE file_layout = 'fhvhv'
    UNION ALL SELECT 'yellow_hours', pickup_date, duration / 3600 FROM trips
              WHERE service = 'yellow'
    UNION ALL SELECT 'green_miles', pickup_date, trip_distance
    FROM trips WHERE service = 'green' AND trip_distance < 100
)
SELECT measure,
       row_number() OVER (PARTITION BY measure ORDER BY max(length) DESC, pickup_date) AS place,
       pickup_date, max(length) AS longest
FROM lengths WHERE length IS NOT NULL GROUP BY measure, pickup_date QUALIFY place <= 10
"""

BEST_TIP_DESTINATIONS = """
SELECT origin.zone AS pickup_zone, goal.zone AS dropoff_zone, tip_amount AS max_tip
FROM green_trips
JOIN taxi_zones origin ON origin.locationid = pulocationid
JOIN taxi_zones goal ON goal.locationid = dolocationid
WHERE tip_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin.zone ORDER BY tip_amount DESC, goal.zone) = 1
"""

TOP_TRIPS_PER_LOCATION = """
SELECT pulocationid,
       row_number() OVER (
           PARTITION BY pulocationid ORDER BY total_amount DESC, tpep_pickup_datetime
       ) AS ranking,
       total_amount, tpep_pickup_datetime
FROM yellow_trips WHERE total_amount IS NOT NULL QUALIFY ranking <= 3
"""

TRIP_TOTAL_RANKS = """
SELECT lpep_pickup_datetime, total_amount, rank() OVER dearest AS total_rank,
       dense_rank() OVER dearest AS total_dense_rank
FROM green_trips WHERE total_amount IS NOT NULL WINDOW dearest AS (ORDER BY total_amount DESC)
"""

NEIGHBOURING_TRIP_TOTALS = """
SELECT lpep_pickup_datetime, total_amount, lag(total_amount) OVER timeline AS prev_total,
       lead(total_amount) OVER timeline AS next_total
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
WINDOW timeline AS (ORDER BY lpep_pickup_datetime, total_amount)
"""

LOCATION_P90_TOTALS = """
SELECT pulocationid, total_amount,
       quantile_cont(total_amount, 0.9) OVER (PARTITION BY pulocationid) AS p90
FROM green_trips
"""

FARE_HISTOGRAM = """
SELECT n::INT AS bin_no, (2.5 * (n - 1))::DOUBLE AS bin_low, (2.5 * n)::DOUBLE AS bin_high,
       (SELECT count(*) FROM yellow_trips
        WHERE fare_amount >= 2.5 * (n - 1)
          AND (fare_amount < 2.5 * n OR fare_amount = 100 AND n = 40)) AS trips
FROM range(1, 41) AS bins(n)
"""

_PAYMENT_PIVOT_COLUMNS = ", ".join(
    f"count(*) FILTER (payment_type = {code}) AS pay_{code}" for code in range(7)
)

PAYMENT_MIX_PIVOT = f"""
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, pulocationid,
       {_PAYMENT_PIVOT_COLUMNS},
       count(*) FILTER ((payment_type BETWEEN 0 AND 6) IS NOT TRUE) AS pay_other
FROM yellow_trips GROUP BY ALL
"""

SHORT_TRIP_SHARE = """
SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       count(*) FILTER (trip_distance <= 1) AS short_trips,
       ((20000 * short_trips + trips) // (2 * trips) * 0.01)::DECIMAL(18, 2) AS short_pct
FROM green_trips GROUP BY 1
"""

TOP_REVENUE_DAYS = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, pickup_date) AS place, *
FROM (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           max(trip_distance) AS max_distance, sum({round_money("total_amount")}) AS revenue
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
QUALIFY place <= 10
"""

MONTHLY_TIP_RATES = f"""
SELECT pickup_month, payment_type, fares, tips,
       coalesce(takings, 0) - coalesce(fares, 0) - coalesce(tips, 0) AS other_charges,
       tips::DOUBLE / nullif(fares, 0)::DOUBLE AS tip_rate
FROM (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, payment_type,
           sum({round_money("fare_amount")}) AS fares, sum({round_money("tip_amount")}) AS tips,
           sum({round_money("total_amount")}) AS takings
    FROM yellow_trips GROUP BY 1, 2
)
"""

LABELLED_TRIPS = """
SELECT tpep_pickup_datetime, total_amount,
       concat_ws(' | ', origin.borough, origin.zone) AS pickup_place,
       concat_ws(' | ', goal.borough, goal.zone) AS dropoff_place
FROM yellow_trips
JOIN taxi_zones origin ON origin.locationid = pulocationid
JOIN taxi_zones goal ON goal.locationid = dolocationid
"""

DROPOFF_PICKUP_MATCHES = """
SELECT vendorid, dolocationid, lpep_dropoff_datetime, count(picked_up) AS pickups,
       first(picked_up ORDER BY abs(epoch(picked_up - lpep_dropoff_datetime)), picked_up)
           AS nearest_pickup
FROM (SELECT *, row_number() OVER () AS trip_no FROM green_trips)
LEFT JOIN (SELECT pulocationid AS place, tpep_pickup_datetime AS picked_up FROM yellow_trips)
       ON place = dolocationid
      AND picked_up > lpep_dropoff_datetime - INTERVAL 11 MINUTE
      AND picked_up < lpep_dropoff_datetime + INTERVAL 11 MINUTE
WHERE lpep_dropoff_datetime IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY trip_no, vendorid, dolocationid, lpep_dropoff_datetime
"""

HIGH_VOLUME_BASE_CODES = """
SELECT CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END || printf('%03x', n)
           AS base_id,
       pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
       pulocationid, dolocationid
FROM (
    SELECT *, trim(dispatching_base_num[2:], ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS n
    FROM fhv_trips WHERE file_layout = 'fhvhv'
)
"""

FLOW_RUN_DASHBOARD = """
WITH recent AS (
    SELECT *, started_at::DATE AS run_date FROM flow_runs
    WHERE started_at >= '2020-12-25' AND started_at < '2021-01-01'
)
SELECT panel, flow_namespace, run_date, flow_name, run_state, runs, success_pct
FROM (
    SELECT 'day_state' AS panel, flow_namespace, run_date, run_state, count(*) AS runs
    FROM recent GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'state' AS panel, flow_namespace, run_state, count(*) AS runs FROM recent GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'flow_state' AS panel, flow_namespace, flow_name, run_state, count(*) AS runs
    FROM recent WHERE run_state IN ('SUCCESS', 'FAILED') GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'success_rate' AS panel, flow_namespace, count(*) AS runs,
           100 * avg((run_state = 'SUCCESS')::INT) AS success_pct
    FROM recent GROUP BY ALL
)
"""
