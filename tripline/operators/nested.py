"""Nested records as flat, linked tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from tripline.functions.json_values import json_array, json_text
from tripline.functions.keys import surrogate_key

ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LIST_INDEX = "_list_index"

# Type names of inferred JSON shapes and the column types that they are stored as. Quoted field
# names are matched first so that they pass through untouched.
_VARIANT_TYPE_PATTERN = re.compile(
    r"`(?:[^`]|``)*`|\b(OBJECT(?=<)|VOID\b(?!:)|DECIMAL(?=\())(?:\(\d+,\d+\))?"
)
_STORAGE_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "DECIMAL": "DOUBLE"}


class NameCollisionError(ValueError):
    """Two fields would end up under the same column or table name."""


@dataclass(frozen=True)
class FlatTable:
    """One table of a normalised record set; ``parent`` is None for the records themselves."""

    name: str
    parent: str | None
    rows: DataFrame


def snake_case(name: str) -> str:
    """``lineStatuses`` becomes ``line_statuses`` and ``PULocationID`` ``pu_location_id``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"\W+", "_", spaced).lower() or "_"


def validate_unique_names(names: Sequence[str], where: str) -> None:
    """Raise ``NameClash`` if any name occurs twice."""
    clashes = sorted(name for name, uses in Counter(names).items() if uses > 1)
    if clashes:
        raise NameCollisionError(
            f"more than one field of {where} is named {', '.join(clashes)}"
        )


def infer_schemas(records: DataFrame, kind: str, record: str) -> dict[str, DataType]:
    """For each kind of record, the one type that fits all of its JSON values.

    Whole numbers mixed with fractions become doubles. A field whose values have nothing in common
    stays a variant.
    """

    def stored_as(word: re.Match[str]) -> str:
        return _STORAGE_TYPES.get(word[1], word[0])

    shapes = records.groupBy(kind).agg(F.schema_of_variant_agg(record)).collect()
    return {
        name: DataType.fromDDL(_VARIANT_TYPE_PATTERN.sub(stored_as, shape))
        for name, shape in shapes
    }


def _iter_leaf_fields(
    value: Column, data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, Column, DataType]]:
    """Name, value and type of everything below ``value`` that is not itself an object."""
    name = "__".join(path) or "value"
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                value[field.name], field.dataType, (*path, snake_case(field.name))
            )
    elif isinstance(data_type, VariantType):
        elements = json_array(value)
        yield name, F.when(elements.isNull(), json_text(value)), StringType()
        yield name, F.transform(elements, lambda item: json_text(item)), ArrayType(
            StringType()
        )
    else:
        yield name, value, data_type


def normalize(
    records: DataFrame, name: str, record: str, keys: Sequence[str]
) -> list[FlatTable]:
    """Split a nested column into a table of its own and a child table for every list in it.

    Objects flatten to ``outer__inner`` columns in snake_case. A list becomes the table
    ``name__field`` with one row per element; plain elements go into the column ``value``. ``keys``
    must identify a record. They are copied to every table, and the link columns ``_row_id``,
    ``_parent_id`` and ``_list_index`` derive from them, so ids are the same on every run.
    """
    row_id = surrogate_key(F.lit(name), *(F.col(key) for key in keys))
    items = records.select(*keys, row_id.alias(ROW_ID), F.col(record).alias("_item"))
    tables = list(_flatten_to_tables(items, name, None, keys))
    validate_unique_names([table.name for table in tables], name)
    return tables


def _flatten_to_tables(
    items: DataFrame, name: str, parent: str | None, keys: Sequence[str]
) -> Iterator[FlatTable]:
    leaves = list(_iter_leaf_fields(F.col("_item"), items.schema["_item"].dataType))
    lists = [
        (field, value) for field, value, kind in leaves if isinstance(kind, ArrayType)
    ]
    plain = [
        (field, value)
        for field, value, kind in leaves
        if not isinstance(kind, ArrayType)
    ]
    links = [column for column in items.columns if column != "_item"]
    validate_unique_names([*links, *(field for field, _ in plain)], name)
    validate_unique_names([field for field, _ in lists], name)

    yield FlatTable(
        name, parent, items.select(*links, *(v.alias(field) for field, v in plain))
    )
    for field, elements in lists:
        child = f"{name}__{field}"
        children = items.select(
            *keys,
            F.col(ROW_ID).alias(PARENT_ID),
            F.posexplode(elements).alias(LIST_INDEX, "_item"),
        ).withColumns(
            {
                LIST_INDEX: F.col(LIST_INDEX).cast("bigint"),
                ROW_ID: surrogate_key(
                    F.lit(child), F.col(PARENT_ID), F.col(LIST_INDEX)
                ),
            }
        )
        yield from _flatten_to_tables(children, child, name, keys)


def get_property_values(properties: Column, key: str) -> Column:
    """The values under one key in a list of key and value pairs, in list order."""
    return F.filter(properties, lambda entry: entry["key"] == key)["value"]
