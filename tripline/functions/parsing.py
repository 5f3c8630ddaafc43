"""Parse strings into typed values. Surrounding spaces are ignored; malformed values become null.

Spark's casts are too lenient for raw files (``NaN``, ``1d`` and ``2020`` are all accepted) and too
strict in one case (``2.0`` is rejected as an integer), so each cast is guarded by a regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tripline.functions.times import from_epoch_millis


def _allow_padding(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"


NUMBER_PATTERN = _allow_padding(
    r"[+-]?(?=\.?[0-9])[0-9]*+\.?+[0-9]*+(?:[eE][+-]?[0-9]++)?"
)
INTEGER_PATTERN = _allow_padding(r"[+-]?[0-9]{1,18}")
_ZERO_FRACTION_PATTERN = _allow_padding(r"[+-]?[0-9]++(?:\.0*+)?")
_ANY_FRACTION_PATTERN = _allow_padding(r"[+-]?[0-9]++(?:\.[0-9]*+)?")
# Numbers that a decimal with scale 19 can represent without rounding.
_DECIMAL_PATTERN = _allow_padding(
    r"[+-]?(?=\.?[0-9])[0-9]*+\.?+(?:[0-9]{0,19}(?:[eE]\+?[0-9]{1,3})?|[0-9]{0,10}[eE]-0*[0-9])"
)
_TIMESTAMP_PATTERN = _allow_padding(
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def is_not_blank(text: Column) -> Column:
    """Return whether the string contains a non-space character. Never returns null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign, fraction and exponent as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_whole(text: Column) -> Column:
    """Parse an integral value such as ``2``, ``+4``, ``2.0`` or ``1e3`` as a 64-bit integer."""
    # Keep this expression small: across a full trip record, a larger one makes the generated code
    # exceed the JIT compiler's method size limit and run at half the speed.
    decimal_string = text.try_cast("decimal(38,19)").try_cast("string")
    digits = F.when(
        text.rlike(_ZERO_FRACTION_PATTERN), F.substring_index(text, ".", 1)
    ).when(
        text.rlike(_DECIMAL_PATTERN), F.replace(decimal_string, F.lit("." + "0" * 19))
    )
    return digits.try_cast("bigint")


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds as a timestamp, truncating any fractional part."""
    millis = F.when(
        text.rlike(_ANY_FRACTION_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).otherwise(parse_number(text).try_cast("bigint"))
    return from_epoch_millis(millis)


_PARSERS = {
    LongType: parse_whole,
    DoubleType: parse_number,
    TimestampNTZType: parse_time,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. For ``StringType``, return it unchanged."""
    if isinstance(data_type, StringType):
        return text
    parser = _PARSERS.get(type(data_type))
    return parser(text) if parser else text.try_cast(data_type)
