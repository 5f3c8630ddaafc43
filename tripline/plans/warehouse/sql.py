"""DuckDB reference queries that give the expected results of the warehouse jobs in tests."""

from tripline.plans.sql_parts import METERED_TRIPS, round_money
from tripline.plans.warehouse.revenue import REVENUE_COLUMNS


def _round_amounts_sql(*columns: str) -> str:
    return ", ".join(f"{round_money(column, 18)} AS {column}" for column in columns)


def _staged_trips_sql(condition: str = "true") -> str:
    return f"""
    SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
           dolocationid AS dropoff_location_id, pickup_datetime, dropoff_datetime,
           store_and_fwd_flag, passenger_count, {_round_amounts_sql("trip_distance")},
           if(service = 'yellow', 1, trip_type) AS trip_type,
           {_round_amounts_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
           {round_money("if(service = 'yellow', 0, ehail_fee)", 18)} AS ehail_fee,
           {_round_amounts_sql("improvement_surcharge", "total_amount")}, payment_type,
           if(service = 'yellow', 'Yellow', 'Green') AS service_type
    FROM {METERED_TRIPS} WHERE vendorid IS NOT NULL AND {condition}
    """


def _trip_fact_sql(condition: str = "true") -> str:
    return f"""
    SELECT * FROM (
        SELECT vendor_id, service_type, rate_code_id, pickup_location_id,
               origin.borough AS pickup_borough, origin.zone AS pickup_zone, dropoff_location_id,
               goal.borough AS dropoff_borough, goal.zone AS dropoff_zone, pickup_datetime,
               dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
               date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes,
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
               improvement_surcharge, total_amount, coalesce(trip.payment_type, 0) AS payment_type,
               coalesce(description, 'Unknown') AS payment_type_description
        FROM ({_staged_trips_sql(condition)}) trip
        LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
        LEFT JOIN taxi_zones goal ON goal.locationid = dropoff_location_id
        LEFT JOIN payment_types paid ON paid.payment_type = coalesce(trip.payment_type, 0)
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY service_type, vendor_id, pickup_datetime, pickup_location_id
        ORDER BY dropoff_datetime, total_amount DESC, rate_code_id, dropoff_location_id,
                 store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
                 mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, payment_type
    )
    """


STAGED_TRIPS_UNION = _staged_trips_sql()

STAGED_FHV_TRIPS = """
SELECT dispatching_base_num, affiliated_base_number, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, pickup_datetime, dropoff_datetime,
       sr_flag AS shared_ride_flag
FROM fhv_trips WHERE file_layout = 'fhv' AND dispatching_base_num IS NOT NULL
"""

STAGING_TEST_REPORT = f"""
SELECT test_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT count(*) FILTER (pickup_datetime IS NULL) AS not_null_metered_pickup,
           count(*) FILTER (pickup_location_id = 0) AS pickup_location_not_zero,
           count(*) FILTER (dropoff_datetime < pickup_datetime) AS dropoff_not_before_pickup,
           (20 * count(payment_type) < 19 * count(*))::BIGINT AS payments_mostly_filled,
           (count(DISTINCT fare_amount) < 2)::BIGINT AS fares_vary
    FROM ({STAGED_TRIPS_UNION})
    UNION ALL BY NAME
    SELECT count(*) FILTER (dispatching_base_num IS NOT NULL AND pickup_datetime IS NULL)
               AS not_null_fhv_pickup,
           count(*) FILTER (trim(dispatching_base_num, ' ') = '') AS fhv_base_not_blank,
           (count(sr_flag) FILTER (dispatching_base_num IS NOT NULL) = 0)::BIGINT
               AS some_fhv_trip_shared,
           (count(dispatching_base_num) < count(*))::BIGINT AS fhv_loses_no_rows
    FROM fhv_trips WHERE file_layout = 'fhv'
) UNPIVOT (failures FOR test_name IN (COLUMNS(*)))
"""

_TRIP_ID = """md5(concat_ws(
    chr(31), coalesce(pickup_datetime::VARCHAR, chr(0)),
    coalesce(pickup_location_id::VARCHAR, chr(0)), vendor_id, service_type
))"""

TRIP_FACT_BUILD = f"SELECT {_TRIP_ID} AS trip_id, * FROM ({_trip_fact_sql()})"


def _before(month: str) -> str:
    return f"file_month < '{month}' AND pickup_datetime < '{month}-01'"


def _lookback_merge_sql(target_table: str, source_condition: str) -> str:
    cutoff = f"(SELECT max(pickup_datetime) - INTERVAL 14 DAY FROM {target_table})"
    return f"""
    SELECT * EXCLUDE (is_new)
    FROM (
        SELECT *, false AS is_new FROM {target_table}
        UNION ALL
        SELECT *, true FROM ({_trip_fact_sql(source_condition)}) WHERE pickup_datetime > {cutoff} OR {cutoff} IS NULL
    )
    QUALIFY is_new = max(is_new) OVER (PARTITION BY {_TRIP_ID})
    """


TRIP_FACT_LOOKBACK = f"""
WITH january AS ({_trip_fact_sql(_before("2020-01"))}),
     july AS ({_lookback_merge_sql("january", _before("2020-07"))})
SELECT {_TRIP_ID} AS trip_id, service_type, vendor_id, pickup_datetime, pickup_location_id,
       dropoff_datetime, total_amount
FROM ({_lookback_merge_sql("july", "true")})
"""

TRIP_FACT_INCREMENTAL = f"""
WITH first_run AS ({_trip_fact_sql(_before("2020-07"))})
SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, total_amount
FROM (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ({_trip_fact_sql()})
    WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM first_run)
       OR NOT EXISTS (FROM first_run)
)
"""

MONTHLY_ZONE_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type,
       {", ".join(f"sum({source_column}) AS {name}" for name, source_column in REVENUE_COLUMNS.items())},
       count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance)::DOUBLE AS avg_monthly_trip_distance
FROM ({_trip_fact_sql()}) GROUP BY 1, 2, 3
"""

YEARLY_ZONE_REVENUE_ROLLUP = f"""
SELECT *, rank() OVER (PARTITION BY service_type, revenue_year ORDER BY total_revenue DESC)
           AS zone_rank
FROM (
    SELECT service_type, year(pickup_datetime)::INT AS revenue_year,
           coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, sum(total_amount) AS total_revenue,
           count(*) AS total_trips, count(DISTINCT month(pickup_datetime)) AS months
    FROM ({_trip_fact_sql()}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
)
"""

VENDOR_DIMENSION = f"""
SELECT DISTINCT vendorid AS vendor_id,
       CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                     WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM {METERED_TRIPS} WHERE vendorid IS NOT NULL
"""

WAREHOUSE_TEST_REPORT = f"""
SELECT test_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT count(*) FILTER (vendor_id IS NULL) AS not_null_vendor_id,
           count(*) FILTER (pickup_datetime IS NULL) AS not_null_pickup_datetime,
           count(*) FILTER (total_amount IS NULL) AS not_null_total_amount,
           count(*) FILTER (service_type NOT IN ('Green', 'Yellow')) AS accepted_service_type,
           count(*) FILTER (payment_type NOT BETWEEN 1 AND 5) AS accepted_payment_type,
           count(pickup_location_id) FILTER (
               pickup_location_id NOT IN (SELECT locationid FROM taxi_zones)
           ) AS related_pickup_location,
           count(dropoff_location_id) FILTER (
               dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones)
           ) AS related_dropoff_location,
           (SELECT count(*) FROM (SELECT 1 FROM taxi_zones GROUP BY locationid HAVING count(*) > 1))
               AS unique_location_id,
           (SELECT count(*)
            FROM (SELECT 1 FROM payment_types GROUP BY payment_type HAVING count(*) > 1))
               AS unique_payment_type,
           (count(*) = 0)::BIGINT AS fact_not_empty
    FROM ({_trip_fact_sql()})
) UNPIVOT (failures FOR test_name IN (COLUMNS(*)))
"""

ZONE_HISTORY_SNAPSHOT = """
SELECT locationid AS location_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY locationid ORDER BY extracted_at) AS valid_to,
       borough, zone, service_zone
FROM (
    SELECT * FROM zone_extracts
    QUALIFY [borough, zone, service_zone] IS DISTINCT FROM
            lag([borough, zone, service_zone]) OVER (PARTITION BY locationid ORDER BY extracted_at)
)
"""

TRIPS_WITH_ZONE_HISTORY = f"""
WITH history AS ({ZONE_HISTORY_SNAPSHOT})
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       total_amount, origin.valid_from AS pickup_valid_from, origin.borough AS pickup_borough,
       origin.zone AS pickup_zone, goal.valid_from AS dropoff_valid_from,
       goal.borough AS dropoff_borough, goal.zone AS dropoff_zone
FROM yellow_trips
ASOF LEFT JOIN history origin
    ON origin.location_id = pulocationid AND tpep_pickup_datetime >= origin.valid_from
ASOF LEFT JOIN history goal
    ON goal.location_id = dolocationid AND tpep_dropoff_datetime >= goal.valid_from
"""
