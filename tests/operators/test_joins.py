import random
from datetime import datetime, timedelta

import pytest

from tests.support import as_multiset, get_executed_plan, make_df
from tripline.operators.joins import (
    enrich,
    interval_join,
    side_by_side,
    with_nearby_events,
)
from tripline.session import settings

TOLERANCE = timedelta(minutes=11)


def events(seed):
    """Generate whole-minute events around 1970 to cover ties, exact bounds and negative epochs."""
    rng = random.Random(seed)
    epoch = datetime(1970, 1, 1)
    times = [epoch + timedelta(minutes=rng.randint(-400, 400)) for _ in range(150)]
    return [(rng.choice([1, 1, 1, 2, None]), time) for time in times] + [(1, None)]


def is_within_tolerance(left, right):
    has_no_nulls = None not in (*left, *right)
    return has_no_nulls and left[0] == right[0] and abs(left[1] - right[1]) < TOLERANCE


@pytest.mark.parametrize("salts", [1, 3])
def test_interval_join_finds_each_pair_once(spark, salts):
    left_df = make_df(spark, "a int, a_time timestamp_ntz", events(1))
    right_df = make_df(spark, "b int, b_time timestamp_ntz", events(2))
    joined_df = interval_join(
        left_df,
        right_df,
        left_df.a == right_df.b,
        ("a_time", "b_time"),
        TOLERANCE,
        salts,
    )
    assert as_multiset(joined_df) == as_multiset(
        a + b for a in events(1) for b in events(2) if is_within_tolerance(a, b)
    )


def test_with_nearby_events_matches_brute_force_search(spark):
    df, other_df = (
        make_df(spark, "key int, time timestamp_ntz", events(seed)) for seed in (1, 2)
    )
    result_df = with_nearby_events(
        df, other_df, "key", "time", TOLERANCE, timedelta(minutes=30)
    )

    def build_expected_row(row):
        times = sorted(
            other[1] for other in events(2) if is_within_tolerance(row, other)
        )
        return (
            *row,
            len(times),
            min(times, key=lambda time: abs(time - row[1]), default=None),
        )

    assert as_multiset(result_df) == as_multiset(
        build_expected_row(row) for row in events(1) if None not in row
    )


def test_side_by_side_performs_null_safe_full_outer_join(spark):
    dfs_by_prefix = {
        "a": make_df(spark, "key int, n int", [(None, 1), (1, 2)]),
        "b": make_df(spark, "key int, n int", [(None, 3), (2, 4)]),
    }
    joined_df = side_by_side(dfs_by_prefix, ["key"])
    assert joined_df.columns == ["key", "a_n", "b_n"]
    assert as_multiset(joined_df) == as_multiset(
        [(None, 1, 3), (1, 2, None), (2, None, 4)]
    )


@pytest.mark.parametrize(
    ("lookup_rows", "is_broadcast"), [(100, True), (1_100_000, False)]
)
def test_enrich_broadcasts_only_small_lookup_tables(spark, lookup_rows, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = enrich(
            spark.range(10), spark.range(lookup_rows), "id", "id", {"found": "id"}
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
