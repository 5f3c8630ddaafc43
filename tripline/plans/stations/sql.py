"""DuckDB reference queries that give the expected results of the station jobs in tests."""

from tripline.plans.sql_parts import whole


def _latest_stations_sql(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM bike_points WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) = 1
    )"""


BIKE_POINTS_UPSERT = f"""
SELECT * EXCLUDE (additional_properties), len(additional_properties) AS property_count
FROM {_latest_stations_sql()}
"""

STATION_PROPERTIES_DELETE_INSERT = f"""
SELECT station_id, list_index, entry.key AS prop_key, entry.value AS prop_value, fetched_at
FROM (
    SELECT *, generate_subscripts(additional_properties, 1) - 1 AS list_index,
           unnest(additional_properties) AS entry
    FROM {_latest_stations_sql("len(additional_properties) > 0")}
)
"""

STATION_HISTORY_BY_TIMESTAMP = """
SELECT station_id, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS valid_to,
       fetched_at, common_name,
       list_filter(additional_properties, lambda p: p.key = 'NbBikes')[1].value AS nb_bikes
FROM (SELECT DISTINCT * FROM bike_points WHERE modified_at IS NOT NULL) seen
WHERE NOT EXISTS (
    FROM bike_points earlier
    WHERE earlier.station_id = seen.station_id AND earlier.fetched_at < seen.fetched_at
      AND earlier.modified_at >= seen.modified_at
)
"""

BIKE_TOP_AREAS = f"""
SELECT row_number() OVER (ORDER BY stations DESC, area) AS place, *
FROM (
    SELECT trim(string_split(common_name, ',')[-1], ' ') AS area, count(*) AS stations
    FROM {_latest_stations_sql()} GROUP BY ALL
)
QUALIFY place <= 15
"""

BIKE_LARGEST_STATIONS = f"""
SELECT row_number() OVER (ORDER BY capacity DESC, station_id) AS place, *
FROM (
    SELECT station_id, common_name, {whole("entry.value")} AS capacity
    FROM (SELECT *, unnest(additional_properties) AS entry FROM {_latest_stations_sql()})
    WHERE entry.key = 'NbDocks'
)
WHERE capacity IS NOT NULL QUALIFY place <= 20
"""

STATION_PHONE_CHECK = r"""
SELECT DISTINCT station_id, entry.value AS phone,
       length(regexp_replace(coalesce(entry.value, ''), '\P{Nd}', '', 'g')) AS digits,
       digits >= 10 AS is_valid
FROM (SELECT station_id, unnest(additional_properties) AS entry FROM bike_points)
WHERE entry.key = 'ContactPhone'
"""

STATION_FETCH_DIFF = """
WITH pairs AS (
    SELECT fetched_at AS later, lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier
    FROM (SELECT DISTINCT fetched_at FROM bike_points) QUALIFY earlier IS NOT NULL
), old_rows AS (
    SELECT station.* REPLACE (later AS fetched_at)
    FROM bike_points station JOIN pairs ON station.fetched_at = earlier
), new_rows AS (
    SELECT station.* FROM bike_points station JOIN pairs ON station.fetched_at = later
)
SELECT fetched_at, station_id, side, count(*) AS copies, modified_at, common_name
FROM (
    SELECT *, 'added' AS side FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
)
GROUP BY ALL
"""
