"""DuckDB reference queries that give the expected results of the audits in tests."""

from tripline.plans.sql_parts import ALL_TRIPS
from tripline.schemas import RAW_TABLE_SCHEMAS

TRIP_RULE_VIOLATIONS = "UNION ALL".join(
    f"""
    SELECT '{rule_name}' AS rule_name, file_month, vendorid, tpep_pickup_datetime, pulocationid,
           passenger_count, fare_amount, total_amount
    FROM yellow_trips WHERE {violation_condition}
    """
    for rule_name, violation_condition in {
        "total_covers_fare": "total_amount < fare_amount",
        "total_not_negative": "total_amount < 0",
        "fare_not_negative": "fare_amount < 0",
        "passengers_in_range": "passenger_count NOT BETWEEN 0 AND 10",
    }.items()
)

ORPHAN_LOCATIONS = f"""
SELECT service AS source_name, location_role, location_id, count(*) AS trips,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM (
    SELECT service, file_month, unnest(['pickup', 'dropoff']) AS location_role,
           unnest([pulocationid, dolocationid]) AS location_id
    FROM {ALL_TRIPS}
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY ALL
"""

TRIP_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count({name}) AS filled,
           filled / nullif(row_count, 0) AS filled_share, count(DISTINCT {name}) AS distinct_values,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS empty_strings,
           filled > 0 AS has_value, distinct_values = 1 AS is_constant
    FROM green_trips
    """ for name in RAW_TABLE_SCHEMAS["green_trips"].names)

LAYER_COUNT_RECONCILIATION = "UNION ALL".join(
    f"""
    SELECT '{service}' AS service_type, raw_rows, staged_rows, fact_rows, repeated_keys,
           raw_locations, fact_locations, staged_rows = raw_rows AS equal_rowcount,
           fact_rows < staged_rows AS fewer_rows,
           raw_locations = fact_locations AS equal_cardinality
    FROM (
        SELECT count(*) AS raw_rows, count(vendorid) AS staged_rows,
               count(DISTINCT pulocationid) AS raw_locations
        FROM {service}_trips
    ), (
        SELECT count(*) AS fact_rows, count(*) FILTER (copies > 1) AS repeated_keys,
               count(DISTINCT pulocationid) AS fact_locations
        FROM (
            SELECT vendorid, {pickup_column}, pulocationid, count(*) AS copies
            FROM {service}_trips WHERE vendorid IS NOT NULL GROUP BY ALL
        )
    )
    """
    for service, pickup_column in (
        ("Green", "lpep_pickup_datetime"),
        ("Yellow", "tpep_pickup_datetime"),
    )
)

SOURCE_FRESHNESS = f"""
SELECT service AS source_name, checked_at, newest_pickup,
       epoch(checked_at - newest_pickup) / 3600 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM (SELECT unnest(['green', 'yellow', 'fhv']) AS service)
LEFT JOIN (SELECT service, max(pickup_datetime) AS newest_pickup FROM {ALL_TRIPS} GROUP BY ALL)
    USING (service),
     (SELECT make_timestamp(2021, 1, unnest([1, 2, 3]), 12, 0, 0) AS checked_at)
"""

OVERLAPPING_FLOW_RUNS = """
SELECT * EXCLUDE (run_state), max(ended_at) OVER (
           PARTITION BY flow_namespace, flow_name ORDER BY started_at, run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS busy_until
FROM flow_runs WHERE ended_at IS NOT NULL QUALIFY started_at < busy_until
"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_id, msg_offset,
       lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
           AS previous_offset,
       msg_offset - previous_offset - 1 AS missing_offsets
FROM ride_messages QUALIFY missing_offsets <> 0
"""
