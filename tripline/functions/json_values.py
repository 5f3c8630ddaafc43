"""Strict JSON parsing: the input must be exactly one valid value, and field names match exactly.

``extract_object_fields`` reads the fields of a flat message as strings. ``parse_json`` returns a
variant, which distinguishes missing fields from nulls and quoted numbers from unquoted ones.

Spark's parsers stop after the first value, so they would accept ``{} junk``. Both functions wrap
the input in an array and append a sentinel. Parsing exactly one value followed by the sentinel
confirms that there is no trailing content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripline.schemas import TEXT, LONG, layout

_END_SENTINEL = "end_of_document_7c1f0a"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _json_path_segment(name: str | None) -> str:
    if name is None:
        return ""
    return f'["{name}"]' if "'" in name else f"['{name}']"


def extract_object_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields from a JSON string as a struct of strings.

    Missing fields are null. The struct is null if the input is not a JSON object.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_END_SENTINEL}":1}}'))
    object_schema = layout(**dict.fromkeys(names, TEXT))
    wrapper_schema = layout(
        values=ArrayType(object_schema), corrupt=TEXT, **{_END_SENTINEL: LONG}
    )

    def unwrap_value(parsed: Column) -> Column:
        is_complete = parsed["corrupt"].isNull() & parsed[_END_SENTINEL].isNotNull()
        return F.when(
            is_complete & (F.size(parsed["values"]) == 1), parsed["values"][0]
        )

    return _let(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate key instead of rejecting the document.

    Spark reads this setting at query execution time, so it must stay enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(
    text: Column, name: str | None = None, as_type: str = "variant"
) -> Column:
    """Parse a JSON string and return its value, or the named field, as ``as_type``.

    Returns null if the JSON is invalid or the cast fails. Objects with duplicate keys are valid
    only after calling ``allow_duplicate_json_keys``.
    """

    def unwrap_value(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(
            is_complete,
            F.try_variant_get(parsed, f"$[0]{_json_path_segment(name)}", as_type),
        )

    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return _let(F.try_parse_json(wrapped), unwrap_value)


def json_field(value: Column, name: str) -> Column:
    """Return a field as a variant: SQL null if it is missing, JSON null if it is null."""
    return F.try_variant_get(value, f"${_json_path_segment(name)}", "variant")


def json_text(value: Column, name: str | None = None) -> Column:
    """Return a field, or the value itself, as an unquoted string; null if missing or null."""
    return F.try_variant_get(value, f"${_json_path_segment(name)}", "string")


def json_text_fields(value: Column, names: Sequence[str]) -> Column:
    """Extract the named fields from a variant as a struct of strings.

    Missing fields are null. The struct is null if the value is not a JSON object.
    """
    return value.try_cast(layout(**dict.fromkeys(names, TEXT)))


def json_array(value: Column, name: str | None = None) -> Column:
    """Return a field, or the value itself, as an array of variants; null if it is not an array."""
    return F.try_variant_get(value, f"${_json_path_segment(name)}", "array<variant>")


def is_json_object(value: Column) -> Column:
    """Return whether the value is a JSON object. Never returns null."""
    return F.try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def is_json_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_json_integer(value: Column) -> Column:
    """Return whether the value is an unquoted 64-bit integer with no fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def is_json_number(value: Column) -> Column:
    """Return whether the value is an unquoted number."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
