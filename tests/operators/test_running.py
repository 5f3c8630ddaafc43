"""Block-wise window operators match Spark's built-in ones and spread a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import as_multiset, make_df
from tripline.operators.running import (
    with_preceding_max,
    with_preceding_sum,
    with_lag_and_lead,
    with_row_number,
)
from tripline.session import settings


@pytest.fixture(autouse=True)
def many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tripline.operators.running.BYTES_PER_BLOCK", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    keys = ["hot", "hot", "hot", "cold", None]
    values = [None, -3, 0, 5, 5, 40]
    data = [(rng.choice(keys), step, rng.choice(values)) for step in range(-100, 200)]
    return make_df(
        spark, "key string, step bigint, value bigint", rng.sample(data, len(data))
    )


@pytest.mark.parametrize("block_size", [None, 16])
def test_preceding_sum_and_max_match_builtin_window_functions(rows, block_size):
    block_id = block_size and F.floor(rows.step / block_size)
    sum_df = with_preceding_sum(
        rows, ["key"], ["step"], {"so_far": F.col("value")}, block_id
    )
    max_df = with_preceding_max(
        rows, ["key"], ["step"], {"so_far": F.col("value")}, block_id
    )

    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert as_multiset(sum_df) == as_multiset(
        rows.select("*", F.zeroifnull(F.sum("value").over(window)))
    )
    assert as_multiset(max_df) == as_multiset(
        rows.select("*", F.max("value").over(window))
    )


def test_global_row_number_matches_builtin_row_number(rows):
    order_by = [F.desc_nulls_last("value"), "step"]
    expected_df = rows.select("*", F.row_number().over(Window.orderBy(*order_by)))
    assert as_multiset(with_row_number(rows, [], order_by, "place")) == as_multiset(
        expected_df
    )


def test_lag_and_lead_handle_block_boundaries_duplicates_and_nulls(rows):
    df = rows.select("key", "value")
    window = Window.orderBy(F.asc_nulls_last("key"), F.asc_nulls_last("value"))
    expected_df = df.select(
        "*", F.lag("value").over(window), F.lead("value").over(window)
    )
    assert as_multiset(with_lag_and_lead(df, "value", ["key"])) == as_multiset(
        expected_df
    )


def test_row_number_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 32_000, numPartitions=32).select(
        F.lit("hot").alias("key")
    )
    numbered_df = with_row_number(duplicates_df, [], ["key"], "place")
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("place"))
        .collect()
    )
    assert max(count for _, count in partition_counts) <= 32_000 / 8
    assert numbered_df.agg(F.count_distinct("place"), F.max("place")).first() == (
        32_000,
        32_000,
    )
