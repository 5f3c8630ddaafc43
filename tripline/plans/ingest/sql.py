"""DuckDB reference queries that give the expected results of the ingest jobs in tests."""

from tripline.plans.ingest.drift import WIDENED_TRIPS_SCHEMA
from tripline.plans.sql_parts import (
    METERED_TRIPS,
    NUMBER_PATTERN,
    UPLOAD_FIELDS,
    time,
    typed,
    whole,
)

ZONED_TRIPS = """(
    SELECT trip.* EXCLUDE (file_month), borough AS pu_borough, zone AS pu_zone,
           service_zone AS pu_service_zone
    FROM yellow_trips trip LEFT JOIN taxi_zones ON locationid = pulocationid
)"""


def _invalid_fields_sql(parse, *positions: int) -> str:
    fields = [f"fields[{position}]" for position in positions]
    return " OR ".join(
        f"(trim({field}, ' ') <> '' AND {parse(field)} IS NULL)" for field in fields
    )


FILE_INGEST_OUTCOMES = f"""
SELECT source_file,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN bad_time_lines > 0 THEN 'rejected'
            WHEN bad_integer_lines > 0 THEN 'soft' ELSE 'strict' END AS outcome,
       data_lines, bad_time_lines, bad_integer_lines,
       if(bad_time_lines = 0, data_lines, 0) AS rows_loaded
FROM (
    SELECT file_name AS source_file, count(fields) AS data_lines,
           count(*) FILTER ({_invalid_fields_sql(time, 2, 3)}) AS bad_time_lines,
           count(*) FILTER ({_invalid_fields_sql(whole, 1, 4)}) AS bad_integer_lines
    FROM (SELECT DISTINCT file_name FROM landing_lines) LEFT JOIN {UPLOAD_FIELDS} USING (file_name)
    GROUP BY ALL
)
"""

_NAMED_FIELDS = ", ".join(
    typed(f"nullif(fields[list_position(header, '{field.name}')], '')", field.dataType)
    + f" AS {field.name}"
    for field in WIDENED_TRIPS_SCHEMA
)

DRIFTED_FILES_UNION = f"""
SELECT file_name, {_NAMED_FIELDS}
FROM {UPLOAD_FIELDS} LEFT JOIN (
    SELECT file_name, string_split(lower(line_text), ',') AS header
    FROM landing_lines WHERE line_no = 1
) USING (file_name)
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, line_no, unnest(string_split(line_text, ',')) AS cell,
           generate_subscripts(string_split(line_text, ','), 1) AS column_no
    FROM landing_lines
), filled AS (
    SELECT file_name, column_no, trim(cell, ' ') AS content FROM cells
    WHERE line_no <> 1 AND trim(cell, ' ') <> ''
)
SELECT file_name, column_no, cell AS column_name,
       CASE WHEN count(content) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(content, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(content, '{NUMBER_PATTERN}')) THEN 'double'
            WHEN bool_and({time("content")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(content) AS filled_values
FROM cells LEFT JOIN filled USING (file_name, column_no)
WHERE line_no = 1 GROUP BY file_name, column_no, cell
"""

TRIP_ANOMALY_TABLES = f"""
SELECT 'suspicious_trips' AS anomaly, * FROM {ZONED_TRIPS} WHERE fare_amount < 3
UNION ALL SELECT 'short_trips', * FROM {ZONED_TRIPS} WHERE trip_distance < 0.5
UNION ALL SELECT 'long_trips', * FROM {ZONED_TRIPS} WHERE trip_distance > 40
UNION ALL SELECT 'invalid_gps', * FROM {ZONED_TRIPS} WHERE coalesce(pulocationid, 0) = 0
"""

BOROUGH_AND_HOUR_REPORTS = f"""
SELECT 'borough' AS report, pu_borough, NULL::INT AS pickup_hour, count(*) AS trips,
       avg(fare_amount) AS avg_fare
FROM {ZONED_TRIPS} GROUP BY pu_borough
UNION ALL
SELECT 'hour', NULL, hour(tpep_pickup_datetime)::INT, count(*), NULL FROM yellow_trips GROUP BY 3
"""

DAILY_PAYMENT_REPORT = f"""
SELECT pickup_datetime::DATE AS trip_date, service AS taxi_type, description AS payment_type,
       count(*) AS trip_count, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM (
    SELECT * FROM {METERED_TRIPS} WHERE year(pickup_datetime) IN (2019, 2020)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount
        ORDER BY service, payment_type
    )
) LEFT JOIN payment_types USING (payment_type)
GROUP BY 1, 2, 3
"""

PARTITION_AND_CLUSTER_TRIPS = """
SELECT vendorid, count(*) AS trips, count(DISTINCT pulocationid) AS pickup_locations,
       count(*) FILTER (fare_amount = 0) AS zero_fare_trips
FROM yellow_trips WHERE tpep_dropoff_datetime::DATE BETWEEN '2020-03-01' AND '2020-03-15'
GROUP BY vendorid
"""
