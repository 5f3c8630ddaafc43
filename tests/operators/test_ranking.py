import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, as_multiset, get_executed_plan, make_df
from tripline.operators.ranking import deduplicate, top_k, with_percentile, with_ranks


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    values = (
        [5.0] * 20
        + [0.0, -0.0, -1e12]
        + [round(rng.gauss(10, 30), 1) for _ in range(40)]
    )
    data = [(rng.choice([1, 1, 2, None]), rng.choice(values)) for _ in range(300)]
    return make_df(
        spark, "key bigint, value double", [*data, (1, None), (3, None), (4, math.inf)]
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranks_match_builtin_window_functions(rows, keys):
    non_null_df = rows.dropna(subset="value")
    window = Window.partitionBy(*keys).orderBy(F.desc("value"))
    expected_df = non_null_df.select(
        "*", F.rank().over(window), F.dense_rank().over(window)
    )
    assert as_multiset(with_ranks(non_null_df, "value", keys)) == as_multiset(
        expected_df
    )


@pytest.mark.parametrize("fraction", [0.0, 0.9, 1.0])
def test_percentile_matches_builtin_percentile(rows, fraction):
    expected_df = rows.select(
        "*", F.percentile("value", fraction).over(Window.partitionBy("key"))
    )
    actual_df = with_percentile(rows, ["key"], "value", fraction, "p")
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_deduplicate_treats_nulls_as_equal_and_limits_groups_before_shuffle(spark):
    df = make_df(
        spark, "key int, value int", [(None, 2), (None, 1), (1, None), (1, 3), (1, 3)]
    )
    deduplicated_df = deduplicate(df, ["key"], [F.asc_nulls_last("value")])
    assert as_multiset(deduplicated_df) == as_multiset([(None, 1), (1, 3)])
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_top_k_avoids_full_sort(spark):
    top_df = top_k(spark.range(1000), [F.desc("id")], 2)
    assert top_df.collect() == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
