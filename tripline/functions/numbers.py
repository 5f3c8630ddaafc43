"""Exact decimal arithmetic for monetary amounts, null-safe sums and distance calculations."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EARTH_RADIUS_MILES = 3958.8


def to_decimal(column: str, decimal_type: DecimalType = DecimalType(38, 3)) -> Column:
    """Cast a double column to decimal, rounding its printed value half up; null on overflow.

    Equivalent to ``try_cast``, which round-trips every value through a string. Amounts nearly
    always have at most 3 decimal places, so those take an arithmetic fast path at a third of the
    cost.
    """
    value = f"`{column}`"
    target_type = decimal_type.simpleString()
    thousandths = f"rint({value} * 1000)"
    use_fast_path = f"abs({value}) < 1e10 AND {thousandths} / 1000 = {value}"
    scaled = f"CAST(bigint({thousandths}) AS DECIMAL(14, 0)) * 0.001BD"
    return F.expr(
        f"if({use_fast_path}, try_cast({scaled} AS {target_type}), try_cast({value} AS {target_type}))"
    )


def money_sum(column: str) -> Column:
    """Aggregate a double column as a decimal sum, rounding each value half up to 3 places.

    Unlike a floating-point sum, the result does not depend on row order.
    """
    return F.sum(to_decimal(column))


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator / denominator`` rounded half up once; null if the denominator is zero.

    Decimal division already rounds. Truncating the quotient at one extra decimal place instead
    avoids double rounding and preserves the digit that the final rounding needs.
    """
    step = F.lit(Decimal(1).scaleb(-places - 1)).cast(
        f"decimal({places + 1},{places + 1})"
    )
    scaled_quotient = F.call_function(
        "div", numerator, F.nullif(denominator, F.lit(0)) * step
    )
    return (scaled_quotient * step).try_cast(f"decimal(18,{places})")


def percentage_where(condition: Column) -> Column:
    """Aggregate the percentage of rows that match the condition, to 2 decimal places."""
    return exact_ratio(F.count_if(condition) * 100, F.count("*"))


def safe_add(*values: Column) -> Column:
    """Add the columns, treating null as zero."""
    return reduce(operator.add, (F.coalesce(value, F.lit(0)) for value in values))


def safe_subtract(first: Column, *others: Column) -> Column:
    """Subtract the other columns from the first, treating null as zero."""
    return safe_add(first) - safe_add(*others)


def haversine(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Return the great-circle distance between two points in degrees; null if any input is null."""
    half_chord = F.sqrt(
        F.sin(F.radians(lat2 - lat1) / 2) ** 2
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    # Clamp to 1: for antipodal points, floating-point error can exceed the domain of asin.
    return 2 * radius * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
