"""DuckDB SQL fragments shared by the ``sql`` modules of the job packages."""

from __future__ import annotations

from pyspark.sql.types import DataType

from tripline.schemas import NUMBER, TIME, LONG

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

ALL_TRIPS = """(
    SELECT 'yellow' AS service, * RENAME (tpep_pickup_datetime AS pickup_datetime,
                                          tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, * RENAME (lpep_pickup_datetime AS pickup_datetime,
                                         lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'fhv' AS service, * FROM fhv_trips
)"""

METERED_TRIPS = f"(SELECT * FROM {ALL_TRIPS} WHERE service <> 'fhv')"

UPLOAD_FIELDS = """(
    SELECT *, string_split(line_text, ',') AS fields FROM landing_lines WHERE line_no <> 1
)"""


def round_money(value: str, precision: int = 38, scale: int = 3) -> str:
    """Return SQL that rounds a double half up from its string form, not its binary value."""
    return f"TRY_CAST(({value})::VARCHAR AS DECIMAL({precision}, {scale}))"


def number(text: str) -> str:
    """Return SQL that parses a numeric string as a double, or null if it is malformed."""
    is_numeric = f"regexp_full_match(trim({text}, ' '), '{NUMBER_PATTERN}')"
    return f"(CASE WHEN {is_numeric} THEN TRY_CAST(({text}) AS DOUBLE) END)"


def whole(text: str) -> str:
    """Return SQL that parses a numeric string as a bigint, or null if it is not an integer."""
    return f"(CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST(({text}) AS BIGINT) END)"


def time(text: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if it is malformed."""
    trimmed = f"trim({text}, ' ')"
    parsed = f"try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{TIMESTAMP_PATTERN}') THEN {parsed} END)"


def typed(text: str, data_type: DataType) -> str:
    """Return SQL that parses a string as ``data_type``; unsupported types stay strings."""
    return {LONG: whole, NUMBER: number, TIME: time}.get(data_type, str)(text)


def divide_half_up(total: str, count: str) -> str:
    """Return SQL that divides a decimal by a count exactly, rounding half up to 2 places."""
    thousandths = f"(({total}) * 1000000)::HUGEINT // (1000 * nullif({count}, 0))"
    return f"(({thousandths})::DECIMAL(24, 0) * 0.001)::DECIMAL(18, 2)"


def try_parse_json(text: str) -> str:
    """Return SQL that parses a string as JSON, or null if it is invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"
