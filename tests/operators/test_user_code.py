import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import at, as_multiset, make_df
from tripline.operators import user_code
from tripline.session import settings


@pytest.mark.parametrize("keys_held", [3, 1000])
def test_reduce_by_key_supports_custom_associative_function(
    spark, monkeypatch, keys_held
):
    monkeypatch.setattr(user_code, "KEYS_HELD_PER_TASK", keys_held)
    rng = random.Random(2)
    keys = [None, 2**60, 2**60 + 1, *[0] * 10, *range(1, 20)]
    data = [(rng.choice(keys), 6 * rng.choice([5, 10, 15, 35])) for _ in range(400)]
    expected = defaultdict(int)
    for key, number in data:
        expected[key] = math.gcd(expected[key], number)

    def compute_gcd(left, right):
        return left.assign(
            number=np.gcd(left.number.to_numpy(int), right.number.to_numpy(int))
        )

    df = make_df(spark, "key bigint, number bigint", data)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert as_multiset(
            user_code.reduce_by_key(df, ["key"], compute_gcd)
        ) == as_multiset(expected.items())


def test_score_batches_preserves_input_columns_and_converts_nan_to_null(spark):
    df = make_df(spark, "id bigint, x double", [(2**60 + 1, 1.5), (None, None)])
    scored_df = user_code.score_batches(
        df, lambda batch: batch.x.to_numpy() * 2, ["id", "x"], "y"
    )
    assert scored_df.collect() == [(2**60 + 1, 1.5, 3.0), (None, None, None)]


def test_score_batches_supports_far_future_timestamps(spark):
    df = make_df(spark, "time timestamp_ntz", [(at("9999-01-01"),)])
    scored_df = user_code.score_batches(
        df, lambda batch: batch.time.dt.year, ["time"], "year"
    )
    assert scored_df.first().year == 9999
