"""DuckDB reference queries that the tests use to verify the results of the API jobs."""

from tripline.plans.api.rides import RIDE_FIELDS
from tripline.plans.sql_parts import (
    divide_half_up,
    round_money,
    time,
    typed,
    try_parse_json,
    whole,
)

_RECORDS = f"""(
    SELECT * EXCLUDE (items) FROM (
        SELECT *, generate_subscripts(items, 1) - 1 AS record_index, unnest(items) AS record
        FROM (
            SELECT load_id, page_no, resource, fetched_at,
                   CASE resource
                       WHEN 'products' THEN json_extract(doc, '$.products[*]')
                       WHEN 'air_quality' THEN json_extract(doc, '$.currentForecast[*]')
                       ELSE json_extract(doc, '$[*]') END AS items
            FROM (SELECT *, {try_parse_json("body")} AS doc FROM api_pages)
        )
    ) WHERE json_type(record) = 'OBJECT'
)"""


def _records_sql(resource: str) -> str:
    return f"(SELECT * FROM {_RECORDS} WHERE resource = '{resource}')"


def _list_entries_sql(resource: str, field: str) -> str:
    entries = f"json_extract(record, '$.{field}[*]')"
    return f"""(
        SELECT *, generate_subscripts({entries}, 1) - 1 AS list_index, unnest({entries}) AS entry
        FROM {_records_sql(resource)}
    )"""


API_RESOURCES_LOAD = f"""
SELECT resource AS table_name, NULL::VARCHAR AS parent_table, count(*) AS row_count
FROM {_RECORDS} GROUP BY resource
UNION ALL
SELECT resource || '__' || lower(regexp_replace(field, '([A-Z])', '_\\1', 'g')), resource,
       sum(json_array_length(record -> field))::BIGINT AS elements
FROM (SELECT *, unnest(json_keys(record)) AS field FROM {_RECORDS})
GROUP BY resource, field HAVING elements > 0
"""

_RIDE_COLUMNS = ", ".join(
    typed(f"(record ->> '{field.name}')", field.dataType) + f" AS {field.name.lower()}"
    for field in RIDE_FIELDS
)

_RIDES = f"""(
    SELECT * RENAME (trip_pickup_datetime AS trip_pickup_date_time)
    FROM (
        SELECT load_id, page_no, record_index, fetched_at, {_RIDE_COLUMNS} FROM {_records_sql("rides")}
    )
)"""

PAGED_RIDES_LOAD = f"""
SELECT * EXCLUDE (fetched_at) FROM {_RIDES} ride
WHERE page_no BETWEEN 1 AND 50 AND NOT EXISTS (
    FROM api_pages page
    WHERE page.resource = 'rides' AND page.load_id = ride.load_id
      AND page.page_no BETWEEN 1 AND ride.page_no AND json({try_parse_json("page.body")}) = '[]'
)
"""


def _exact_sum_sql(column: str) -> str:
    return f"sum({round_money(column, 18, 6)})"


PAGED_RIDES_SUMMARY = f"""
SELECT if(grouping(vendor_name) = 1, 'all', 'vendor') AS scope, vendor_name, count(*) AS trips,
       min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup,
       {divide_half_up("100 * count(*) FILTER (payment_type = 'Credit')", "count(*)")} AS credit_pct,
       {divide_half_up(_exact_sum_sql("tip_amt"), "1")} AS total_tips,
       {divide_half_up(_exact_sum_sql("total_amt"), "1")} AS total_revenue,
       {divide_half_up(_exact_sum_sql("fare_amt"), "count(fare_amt)")} AS avg_fare,
       {divide_half_up(_exact_sum_sql("trip_distance"), "count(trip_distance)")} AS avg_distance,
       {divide_half_up(_exact_sum_sql("tip_amt"), "count(tip_amt)")} AS avg_tip
FROM ({PAGED_RIDES_LOAD}) GROUP BY ROLLUP (vendor_name)
"""

PAGED_RIDES_BY_DAY_AND_PAYMENT = f"""
SELECT trip_pickup_date_time::DATE AS trip_date, payment_type, count(*) AS trips
FROM ({PAGED_RIDES_LOAD}) GROUP BY ALL
"""

RIDES_CURSOR_LOAD = f"""
WITH offered AS (
    SELECT load_id, page_no, record_index,
           make_date(year(fetched_at), if(month(fetched_at) < 7, 1, 7), 1) AS run_start,
           trip_pickup_date_time, total_amt
    FROM {_RIDES} WHERE trip_pickup_date_time >= '2019-01-01'
)
SELECT * FROM offered ride
WHERE trip_pickup_date_time > (
    SELECT coalesce(max(trip_pickup_date_time), '-infinity') FROM offered earlier
    WHERE earlier.run_start < ride.run_start
)
"""

RIDE_STRAIGHT_LINE_DISTANCE = f"""
SELECT load_id, page_no, record_index, trip_distance,
       2 * 3958.8 * asin(sqrt(
           sin(radians(end_lat - start_lat) / 2) ** 2
           + cos(radians(start_lat)) * cos(radians(end_lat))
             * sin(radians(end_lon - start_lon) / 2) ** 2
       )) AS straight_miles,
       trip_distance / nullif(straight_miles, 0) AS detour_ratio
FROM {_RIDES}
"""

PRODUCT_BRAND_PRICES = f"""
SELECT *, row_number() OVER (ORDER BY avg_price DESC, brand) AS place
FROM (
    SELECT brand, count(*) AS products, {divide_half_up("sum(price)", "count(price)")} AS avg_price
    FROM (
        SELECT if(json_exists(record, '$.brand'), record ->> 'brand', 'N/A') AS brand,
               CASE WHEN json_type(record -> 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (record ->> 'price')::DECIMAL(18, 6) END AS price
        FROM {_records_sql("products")}
    ) GROUP BY brand
)
"""

_PRODUCT_ID = "md5(concat_ws(chr(31), 'products', load_id, page_no, record_index))"


def _product_children_sql(field: str, columns: str) -> str:
    return f"""
    SELECT 'products__{field}' AS table_name, load_id, page_no, record_index, list_index,
           {_PRODUCT_ID} AS parent_id,
           md5(concat_ws(chr(31), table_name, parent_id, list_index)) AS row_id, {columns}
    FROM {_list_entries_sql("products", field)}
    """


_REVIEW_COLUMNS = (
    "(entry ->> 'rating')::BIGINT AS rating, entry ->> 'comment' AS comment"
)

PRODUCTS_NORMALIZE = f"""
SELECT 'products' AS table_name, load_id, page_no, record_index, NULL::BIGINT AS list_index,
       {_PRODUCT_ID} AS row_id, NULL::VARCHAR AS parent_id, (record ->> 'id')::BIGINT AS id,
       record ->> 'title' AS title, record ->> 'category' AS category,
       (record ->> 'price')::DOUBLE AS price, record ->> 'brand' AS brand,
       (record ->> '$.dimensions.width')::DOUBLE AS dimensions__width,
       (record ->> '$.dimensions.height')::DOUBLE AS dimensions__height,
       (record ->> '$.dimensions.depth')::DOUBLE AS dimensions__depth
FROM {_records_sql("products")}
UNION ALL BY NAME {_product_children_sql("tags", "entry ->> '$' AS tag")}
UNION ALL BY NAME {_product_children_sql("reviews", _REVIEW_COLUMNS)}
"""

ACCIDENT_CASUALTY_REPORT = f"""
SELECT report, label, count(*) AS total,
       row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, label) AS place
FROM (
    SELECT 'severity' AS report, record ->> 'severity' AS label FROM {_records_sql("accidents")}
    UNION ALL
    SELECT 'casualty_mode', entry ->> 'mode' FROM {_list_entries_sql("accidents", "casualties")}
)
WHERE label IS NOT NULL GROUP BY report, label QUALIFY report = 'severity' OR place <= 10
"""

GENERATOR_SOURCE_LOAD = f"""
SELECT load_id, page_no,
       row_number() OVER (PARTITION BY load_id, page_no ORDER BY record_index, list_index) - 1
           AS yield_index,
       {whole("record ->> 'id'")} AS accident_id, {time("record ->> 'date'")} AS accident_time,
       record ->> 'borough' AS borough, record ->> 'severity' AS severity,
       {whole("entry ->> 'age'")} AS age, entry ->> 'mode' AS mode
FROM {_list_entries_sql("accidents", "casualties")} WHERE json_type(entry) = 'OBJECT'
"""

LINE_STATUS_REPORT = f"""
SELECT load_id, page_no, record_index, list_index, record ->> 'name' AS name,
       record ->> 'modeName' AS mode_name,
       entry ->> 'statusSeverityDescription' AS status_severity_description
FROM {_list_entries_sql("line_status", "lineStatuses")}
"""

AIR_FORECAST_LOAD = f"""
SELECT load_id, page_no, record_index, fetched_at, record ->> 'forecastType' AS forecast_type,
       record ->> 'forecastBand' AS forecast_band, record ->> 'forecastSummary' AS forecast_summary
FROM {_records_sql("air_quality")}
"""

PAGE_URL_PARTS = r"""
WITH addresses AS (
    SELECT page_id,
           CASE WHEN regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.-]*://[^\s\pZ]*')
                THEN split_part(url[strpos(url, '://') + 3:], '#', 1) END AS rest
    FROM pages
), parts AS (
    SELECT page_id, split_part(rest, '?', 1) AS front, split_part(front, '/', 1) AS authority,
           string_split(rest[length(front) + 2:], '&') AS parameters
    FROM addresses
)
SELECT page_id, nullif(split_part(split_part(authority, '@', -1), ':', 1), '') AS url_host,
       front[length(authority) + 1:] AS url_path,
       list_filter(parameters, lambda p: starts_with(p, 'utm_source='))[1][12:] AS utm_source
FROM parts
"""
