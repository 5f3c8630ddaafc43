"""SCD Type 2 history is the same for a full load, incremental loads and replayed snapshots."""

import random

import pytest

from tests.builders import seconds_after_noon
from tests.support import as_multiset, make_df
from tripline.operators.history import apply_scd2_by_columns, apply_scd2_by_timestamp


def generate_snapshots(values):
    rng = random.Random(11)
    rows = [
        (key, seconds_after_noon(run), rng.choice(values))
        for run in range(8)
        for key in range(12)
    ]
    return [row for row in rows for _ in range(rng.choice([0, 1, 1, 2]))]


def apply_in_batches(
    spark, history_schema, snapshot_schema, rows, cutoff_seconds, apply_scd2
):
    history = []
    for batch in (
        [row for row in rows if row[1] < seconds_after_noon(cutoff_seconds)],
        rows,
    ):
        current_df = make_df(
            spark, history_schema, [row for row in history if not row.valid_to]
        )
        versions = apply_scd2(
            current_df, make_df(spark, snapshot_schema, batch)
        ).collect()
        history = [row for row in history if row.valid_to] + versions
    return history


@pytest.mark.parametrize("cut", [0, 5, 8])
def test_scd2_by_columns_creates_version_when_value_changes(spark, cut):
    rows = generate_snapshots(["a", "a", "A", "a ", None])
    expected, current_by_key = [], {}
    for key, taken_at, value in rows:
        if key not in current_by_key or current_by_key[key][1] != value:
            if key in current_by_key:
                current_by_key[key][-1] = taken_at
            current_by_key[key] = [key, value, taken_at, None]
            expected.append(current_by_key[key])

    history = apply_in_batches(
        spark,
        "key int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        "key int, taken_at timestamp_ntz, value string",
        rows,
        cut,
        lambda *dfs: apply_scd2_by_columns(*dfs, ["key"], "taken_at", ["value"]),
    )
    assert as_multiset(history) == as_multiset(expected)


@pytest.mark.parametrize("cut", [0, 5, 8])
def test_scd2_by_timestamp_creates_version_only_for_later_modification_time(spark, cut):
    rows = generate_snapshots(
        [None, *(seconds_after_noon(-seconds) for seconds in range(6))]
    )
    expected, current_by_key = [], {}
    for key, taken_at, modified_at in rows:
        if modified_at and (
            key not in current_by_key or current_by_key[key][2] < modified_at
        ):
            if key in current_by_key:
                current_by_key[key][-1] = modified_at
            current_by_key[key] = [key, taken_at, modified_at, None]
            expected.append(current_by_key[key])

    history = apply_in_batches(
        spark,
        "key int, taken_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
        "key int, taken_at timestamp_ntz, modified_at timestamp_ntz",
        rows,
        cut,
        lambda *dfs: apply_scd2_by_timestamp(*dfs, ["key"], "taken_at", "modified_at"),
    )
    assert as_multiset(history) == as_multiset(expected)
