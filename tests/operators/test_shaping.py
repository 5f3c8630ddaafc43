import pytest

from tests.support import as_multiset, make_df
from tripline.operators.shaping import (
    SchemaMismatchError,
    conform_to_schema,
    enforce_schema,
    union_with_source_tag,
)
from tripline.operators.summaries import histogram
from tripline.schemas import NUMBER, TEXT, LONG, layout


def test_conform_to_schema_uses_first_case_insensitive_column_match(spark):
    df = make_df(spark, "`my.Fare_1` int, fare_2 int, ID string", [(1, 2, "x")])
    conformed_df = conform_to_schema(
        df, layout(id=LONG, fare=NUMBER, note=TEXT), {"fare": ".*fare.*"}
    )
    assert conformed_df.first().asDict() == {"id": None, "fare": 1.0, "note": None}


def test_enforce_schema_reports_all_mismatches(spark):
    df = make_df(spark, "a int, c string", [])
    with pytest.raises(
        SchemaMismatchError, match="a should be bigint.*b .* missing.*c is not declared"
    ):
        enforce_schema(df, layout(a=LONG, b=TEXT))


def test_union_with_source_tag_keeps_common_columns_in_first_df_order(spark):
    dfs_by_source = {
        "x": make_df(spark, "a int, own int, b int", [(1, 0, 2)]),
        "y": make_df(spark, "b int, a int", [(4, 3)]),
    }
    assert as_multiset(union_with_source_tag(dfs_by_source, "tag")) == as_multiset(
        [(1, 2, "x"), (3, 4, "y")]
    )


def test_histogram_bins_boundary_values_consistently_with_reported_edges(spark):
    values = [0.1 * n for n in range(11)] + [None, -0.01, 1.01]
    bins_df = histogram(make_df(spark, "value double", zip(values)), "value", 0, 1, 10)
    assert [row.rows for row in sorted(bins_df.collect())] == [1] * 9 + [2]
