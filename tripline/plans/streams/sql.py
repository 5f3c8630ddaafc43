"""DuckDB reference queries that give the expected final results of the streaming jobs in tests."""

from tripline.plans.sql_parts import number, time, typed, try_parse_json, whole
from tripline.plans.streams.messages import GREEN_RIDE_SCHEMA


def _topic_records_sql(topic: str) -> str:
    doc = try_parse_json("msg_value")
    return f"""(
        SELECT *, CASE WHEN json_type({doc}) = 'OBJECT' THEN {doc} END AS doc
        FROM ride_messages WHERE topic = '{topic}'
    )"""


def _text(field: str) -> str:
    return f"(doc ->> '{field}')"


def _sessionize_sql(events: str, keys: str, gap: str) -> str:
    return f"""(
        SELECT {keys}, min(moment) AS first_time, max(moment) AS last_time, count(*) AS events
        FROM (
            SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY {keys} ORDER BY moment)
                       AS run
            FROM (
                SELECT *, moment > lag(moment) OVER (PARTITION BY {keys} ORDER BY moment)
                                   + INTERVAL {gap} AS after_pause
                FROM ({events}) WHERE COLUMNS(*) IS NOT NULL
            )
        ) GROUP BY {keys}, run
    )"""


_PRECEDING_OFFSETS_WINDOW = """(
    PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)"""

_KEYED_DROPOFFS = """(
    SELECT * FROM ride_messages
    WHERE topic = 'ride_dropoffs' AND msg_key IS NOT NULL AND msg_value IS NOT NULL
)"""

STREAM_RIDES_TO_TABLE = f"""
SELECT partition_id, msg_offset, {whole(_text("PULocationID"))} AS pulocationid,
       {whole(_text("DOLocationID"))} AS dolocationid,
       {number(_text("trip_distance"))} AS trip_distance,
       {number(_text("total_amount"))} AS total_amount,
       epoch_ms(trunc({number(_text("tpep_pickup_datetime"))})::BIGINT) AS pickup_datetime
FROM {_topic_records_sql("rides")} WHERE doc IS NOT NULL
"""

STREAM_RIDES_TO_DATABASE = STREAM_RIDES_TO_TABLE

_RIDES_WITH_PICKUP_TIME = (
    f"(SELECT * FROM ({STREAM_RIDES_TO_TABLE}) WHERE pickup_datetime IS NOT NULL)"
)

_GREEN_FIELDS = ", ".join(
    f"{typed(_text(field.name), field.dataType)} AS {field.name.lower()}"
    for field in GREEN_RIDE_SCHEMA
)

STREAM_GREEN_RIDES_TYPED = f"""
SELECT partition_id, msg_offset, {_GREEN_FIELDS},
       {time(_text("lpep_pickup_datetime"))} AS pickup_timestamp
FROM {_topic_records_sql("green_rides")} WHERE doc IS NOT NULL
"""

STREAM_CONFORM_VERSIONS = f"""
WITH judged AS (
    SELECT *, if(schema_version = 1, doc -> 'vendor_id', doc -> 'vendorId') AS vendor,
           if(schema_version = 2, doc -> 'pu_location_id', NULL) AS place,
           CASE WHEN schema_version = 3 THEN 'incompatible'
                WHEN (schema_version IN (1, 2)) IS NOT TRUE THEN 'unknown_version'
                WHEN json_type(vendor) = 'VARCHAR'
                 AND json_type(doc -> 'passenger_count') IN ('BIGINT', 'UBIGINT')
                 AND json_type(doc -> 'trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(place), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                THEN 'accepted' ELSE 'malformed' END AS status
    FROM {_topic_records_sql("rides_versioned")}
)
SELECT partition_id, msg_offset, schema_version, status,
       vendor_id, passenger_count, trip_distance, pu_location_id
FROM judged LEFT JOIN (
    SELECT partition_id, msg_offset, vendor ->> '$' AS vendor_id,
           {whole(_text("passenger_count"))} AS passenger_count,
           {number(_text("trip_distance"))} AS trip_distance,
           {whole("(place ->> '$')")} AS pu_location_id
    FROM judged WHERE status = 'accepted'
) USING (partition_id, msg_offset)
"""

STREAM_ROUTE_BY_AMOUNT = f"""
SELECT partition_id, msg_offset,
       CASE {number(_text("total_amount"))} >= 40
           WHEN true THEN 'high_amount' WHEN false THEN 'low_amount' ELSE 'dead_letter'
       END AS route,
       msg_key, msg_value
FROM {_topic_records_sql("rides")}
"""

STREAM_HOURLY_REVENUE = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, pulocationid, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM {_RIDES_WITH_PICKUP_TIME} GROUP BY ALL
"""

STREAM_PEAK_HOUR = f"""
SELECT window_start::DATE AS peak_date, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start, total_amount
    FROM {_RIDES_WITH_PICKUP_TIME}
)
GROUP BY window_start
QUALIFY row_number() OVER (PARTITION BY peak_date ORDER BY num_trips DESC, window_start) = 1
"""

MESSAGE_LATENESS_AUDIT = f"""
SELECT partition_id, msg_offset, pickup_datetime AS event_time,
       greatest(date_diff('millisecond', pickup_datetime, newest), 0) AS lateness_ms,
       CASE WHEN newest >= time_bucket(INTERVAL 10 SECOND, pickup_datetime) + INTERVAL 15 SECOND
            THEN 'dropped' WHEN lateness_ms > 0 THEN 'late' ELSE 'on_time' END AS verdict
FROM (SELECT *, max(pickup_datetime) OVER {_PRECEDING_OFFSETS_WINDOW} AS newest FROM {_RIDES_WITH_PICKUP_TIME})
"""

STREAM_RUNNING_COUNTS = f"""
SELECT counter, group_value, count(*) AS records
FROM (
    SELECT unnest(['vendor', 'payment_type']) AS counter,
           unnest([{_text("VendorID")}, {_text("payment_type")}]) AS group_value
    FROM {_topic_records_sql("ride_dropoffs")}
)
WHERE counter = 'vendor' AND group_value IS NOT NULL OR group_value IN ('1', '2') GROUP BY ALL
"""

STREAM_VENDOR_SLIDING_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS trips,
       vendor_id::VARCHAR AS msg_key, count(*)::VARCHAR AS msg_value
FROM (
    SELECT {whole("fields[1]")} AS vendor_id,
           time_bucket(INTERVAL 5 MINUTE, {time("fields[2]")}) - to_minutes(unnest([0, 5]))
               AS window_start
    FROM (SELECT string_split(msg_value, ', ') AS fields FROM {_topic_records_sql("rides_csv")})
)
WHERE window_start IS NOT NULL GROUP BY window_start, vendor_id
"""

STREAM_COUNT_CHANGELOG = f"""
SELECT partition_id, msg_offset, msg_key,
       row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset, partition_id) AS running_count
FROM {_KEYED_DROPOFFS}
"""

STREAM_WINDOW_COUNTS_WITH_GRACE = f"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, msg_key, count(*) AS records
FROM (
    SELECT msg_key, time_bucket(INTERVAL 10 SECOND, record_time) AS window_start,
           max(record_time) OVER {_PRECEDING_OFFSETS_WINDOW} AS newest
    FROM {_KEYED_DROPOFFS}
)
WHERE newest IS NULL OR newest < window_start + INTERVAL 15 SECOND GROUP BY window_start, msg_key
"""

STREAM_DROPOFF_PICKUP_JOIN = f"""
WITH dropoffs AS MATERIALIZED (
    SELECT *, {_text("VendorID")} AS vendor_id,
           {time(_text("tpep_dropoff_datetime"))} AS last_dropoff_time
    FROM {_topic_records_sql("ride_dropoffs")}
), pickups AS MATERIALIZED (
    SELECT *, {whole(_text("PULocationID"))} AS pulocationid,
           {time(_text("tpep_pickup_datetime"))} AS pickup_time
    FROM {_topic_records_sql("ride_pickups")}
)
SELECT dropoffs.partition_id AS dropoff_partition, dropoffs.msg_offset AS dropoff_offset,
       pickups.partition_id AS pickup_partition, pickups.msg_offset AS pickup_offset,
       vendor_id, pulocationid, pickup_time, last_dropoff_time
FROM dropoffs JOIN pickups ON dropoffs.msg_key = pulocationid::VARCHAR
WHERE abs(epoch_us(dropoffs.record_time) - epoch_us(pickups.record_time)) <= 20 * 60e6
  AND abs(epoch(last_dropoff_time) - epoch(pickup_time)) < 11 * 60
"""

_PAYMENTS = f"""
SELECT {_text("payment_type")} AS payment_type, record_time AS moment
FROM {_topic_records_sql("ride_dropoffs")}
"""

STREAM_PAYMENT_SESSIONS = f"""
SELECT payment_type, first_time AS session_start, last_time + INTERVAL 60 SECOND AS session_end,
       events AS records
FROM {_sessionize_sql(_PAYMENTS, "payment_type", "60 SECOND")}
"""

_ROUTE_DROPOFFS = f"""
SELECT pulocationid, dolocationid, {time("lpep_dropoff_datetime")} AS moment
FROM ({STREAM_GREEN_RIDES_TYPED})
"""

STREAM_LONGEST_ROUTE_STREAK = f"""
SELECT *, rank() OVER (ORDER BY trips DESC) AS streak_rank
FROM (
    SELECT pulocationid, dolocationid, first_time AS first_dropoff, last_time AS last_dropoff,
           events AS trips
    FROM {_sessionize_sql(_ROUTE_DROPOFFS, "pulocationid, dolocationid", "5 MINUTE")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY events DESC, first_time
    )
)
"""
