import json

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, make_df
from tripline.operators.nested import (
    NameCollisionError,
    infer_schemas,
    normalize,
    snake_case,
)


def normalize_to_tables(spark, *documents):
    json_df = make_df(
        spark, "n int, text string", enumerate(map(json.dumps, documents))
    )
    records_df = json_df.select(
        "n", F.lit("t").alias("kind"), F.parse_json("text").alias("record")
    )
    schema = infer_schemas(records_df, "kind", "record")["t"]
    typed_df = records_df.withColumn("record", F.col("record").cast(schema))
    return {table.name: table for table in normalize(typed_df, "t", "record", ["n"])}


def test_snake_case():
    names = ["lineStatuses", "PULocationID", "Trip_Distance", "a b.c"]
    expected = ["line_statuses", "pu_location_id", "trip_distance", "a_b_c"]
    assert list(map(snake_case, names)) == expected


def test_flattens_objects_and_widens_types(spark):
    tables = normalize_to_tables(
        spark, {"a": 1, "theBox": {"w": 1}, "v": None}, {"a": 1.5, "OBJECT": True}
    )
    assert dict(tables["t"].rows.drop("n", "_row_id").dtypes) == {
        "a": "double",
        "object": "boolean",
        "the_box__w": "bigint",
        "v": "string",
    }


def test_nested_arrays_become_child_tables_linked_by_parent_id(spark):
    record = {"lines": [{"name": "a", "stopIds": [7, 7]}, {"name": "b", "stopIds": []}]}
    tables = normalize_to_tables(spark, record, record, {"lines": None})
    parents = {name: table.parent for name, table in tables.items()}
    assert parents == {"t": None, "t__lines": "t", "t__lines__stop_ids": "t__lines"}

    lines_df = tables["t__lines"].rows.selectExpr("_row_id AS _parent_id", "name")
    stops_df = tables["t__lines__stop_ids"].rows.join(lines_df, "_parent_id")
    expected = [(n, "a", index, 7) for n in (0, 1) for index in (0, 1)]
    assert as_multiset(
        stops_df.select("n", "name", "_list_index", "value")
    ) == as_multiset(expected)
    assert stops_df.select("_row_id").distinct().count() == 4


def test_mixed_scalar_and_array_field_preserves_all_values(spark):
    tables = normalize_to_tables(spark, {"tags": "a"}, {"tags": ["b", 2]})
    assert as_multiset(tables["t"].rows.select("tags")) == as_multiset(
        [("a",), (None,)]
    )
    assert as_multiset(tables["t__tags"].rows.select("value")) == as_multiset(
        [("b",), ("2",)]
    )


@pytest.mark.parametrize(
    "record", [{"aB": 1, "a_b": 2}, {"a": {"b": [1]}, "a__b": [2]}]
)
def test_raises_on_name_collision(spark, record):
    with pytest.raises(NameCollisionError):
        normalize_to_tables(spark, record)
