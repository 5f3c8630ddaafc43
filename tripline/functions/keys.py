"""Row fingerprints and surrogate keys for tables without a natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from tripline.functions.numbers import to_decimal
from tripline.functions.times import format_timestamp


def _to_canonical_string(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp(value)
    if isinstance(field.dataType, DoubleType):
        decimal_string = to_decimal(field.name).cast("string")
        return F.rtrim(F.rtrim(decimal_string, F.lit("0")), F.lit("."))
    return value.cast("string")


def row_fingerprint(
    schema: StructType, columns: Sequence[str], separator: str = ""
) -> Column:
    """Return the MD5 hash of the columns concatenated as strings, omitting nulls.

    Timestamps are formatted to the second and doubles to at most 3 decimal places (``70``,
    ``7.5``). Without a separator, locations (1, 23) and (12, 3) collide. That is the default for
    backward compatibility with IDs in previously loaded tables; pass a separator for new tables.
    """
    return F.md5(
        F.concat_ws(
            separator, *(_to_canonical_string(schema[name]) for name in columns)
        )
    )


def surrogate_key(*key_columns: Column) -> Column:
    """Return a deterministic, non-null hash of the key columns, treating null as a distinct value."""
    key_strings = [
        F.coalesce(column.cast("string"), F.lit("\x00")) for column in key_columns
    ]
    return F.md5(F.concat_ws("\x1f", *key_strings))
