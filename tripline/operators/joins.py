"""Lookup joins, null-safe joins and time-range joins.

A DataFrame is broadcast only after a size check. Larger ones are shuffled, and Spark's adaptive
query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import epoch_micros, from_epoch_micros, duration_micros
from tripline.session import estimate_size_bytes

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within ``MAX_BROADCAST_BYTES``."""
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's key columns.

    Also use this to join a per-key aggregate back to its source rows: each side gets its own
    shuffle, which Spark needs in order to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str,
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add columns from ``lookup`` by joining its ``key`` to the facts' ``on`` column.

    ``columns`` maps output names to lookup columns, so one lookup can serve as a role-playing
    dimension. ``how="inner"`` drops unmatched facts.
    """
    attributes = broadcast_if_small(lookup).select(
        F.col(key).alias("_lookup_key"),
        *(F.col(source).alias(name) for name, source in columns.items()),
    )
    return facts.join(attributes, F.col(on) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def find_unmatched_rows(
    rows: DataFrame, on: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Return rows whose non-null ``on`` value has no matching ``key`` in the lookup."""
    return enrich(rows.filter(F.col(on).isNotNull()), lookup, on, key, {}, "left_anti")


def side_by_side(
    dfs_by_prefix: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Combine two DataFrames with a null-safe full outer join on ``keys``.

    Non-key columns get their DataFrame's prefix, and are null where it has no matching row.
    """
    left, right = (
        df.toDF(*(f"{prefix}_{name}" for name in df.columns))
        for prefix, df in dfs_by_prefix.items()
    )
    key_pairs = {key: [f"{prefix}_{key}" for prefix in dfs_by_prefix] for key in keys}
    joined = left.join(
        right, [F.equal_null(*pair) for pair in key_pairs.values()], "full_outer"
    )
    merged = joined.select(
        *(F.coalesce(*pair).alias(key) for key, pair in key_pairs.items()), "*"
    )
    return merged.drop(*(name for pair in key_pairs.values() for name in pair))


def _bucket(time_us: Column, width_us: int) -> Column:
    return F.call_function("div", time_us, F.lit(width_us))


def _buckets_within(time_us: Column, tolerance_us: int, width_us: int) -> Column:
    return F.explode(
        F.sequence(
            _bucket(time_us - tolerance_us, width_us),
            _bucket(time_us + tolerance_us, width_us),
        )
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    time_cols: tuple[str, str],
    tolerance: timedelta,
    num_salts: int = 4,
) -> DataFrame:
    """Join rows that satisfy ``on`` and whose ``time_cols`` are less than ``tolerance`` apart.

    A time bucket is added to the join key, so each row is compared only with rows close in time
    and a hot key is spread across one task per bucket. The left rows of a bucket are further salted
    into ``num_salts`` groups, and the right rows are replicated for each salt. The inputs may be
    batch or streaming DataFrames, and must not share any column names.
    """
    tolerance_us = duration_micros(tolerance)
    width_us = 8 * tolerance_us
    left_time_us, right_time_us = (epoch_micros(F.col(time)) for time in time_cols)
    salted_left = left.withColumns(
        {
            "_left_at": left_time_us,
            "_left_bucket": _bucket(left_time_us, width_us),
            "_left_salt": F.pmod(F.xxhash64(*left.columns), F.lit(num_salts)).cast(
                "int"
            ),
        }
    )
    replicated_right = (
        right.withColumn("_right_at", right_time_us)
        .withColumn(
            "_right_bucket", _buckets_within(F.col("_right_at"), tolerance_us, width_us)
        )
        .withColumn(
            "_right_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
    )
    range_condition = F.expr(
        "_left_bucket = _right_bucket AND _left_salt = _right_salt"
    ) & (F.abs(F.col("_left_at") - F.col("_right_at")) < tolerance_us)
    return salted_left.join(replicated_right, on & range_condition).select(
        *left.columns, *right.columns
    )


def _located(rows: DataFrame, key: str, time: str) -> DataFrame:
    has_key_and_time = F.col(key).isNotNull() & F.col(time).isNotNull()
    return rows.filter(has_key_and_time).withColumn("_at", epoch_micros(F.col(time)))


def _build_timeline(
    rows: DataFrame, events: DataFrame, key: str, tolerance_us: int, width_us: int
) -> DataFrame:
    """Aggregate to one row per key, time block and timestamp, with the event count in ``_events``.

    Events within the tolerance of a block boundary are replicated into the adjacent block.
    ``_asked`` flags the timestamps that occur in ``rows``.
    """
    time_us = F.col("_at")
    query_points = rows.select(
        key,
        time_us,
        _bucket(time_us, width_us).alias("_block"),
        F.lit(True).alias("_asked"),
    )
    event_points = events.select(
        key,
        time_us,
        _buckets_within(time_us, tolerance_us, width_us).alias("_block"),
        F.lit(False).alias("_asked"),
    )
    return (
        query_points.unionByName(event_points)
        .groupBy(key, "_block", time_us)
        .agg(
            F.count_if(~F.col("_asked")).alias("_events"),
            F.bool_or("_asked").alias("_asked"),
        )
    )


def _compute_nearby_stats(
    timeline: DataFrame, key: str, tolerance_us: int
) -> DataFrame:
    """Compute ``nearby`` and ``nearest`` for the timeline rows flagged with ``_asked``."""
    time_us = F.col("_at")
    prev_event_us = F.col("_before")
    next_event_us = F.col("_after")
    window = Window.partitionBy(key, "_block").orderBy(time_us)

    def count_events_up_to(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("_events").over(frame), F.lit(0))

    with_event_time = timeline.withColumn(
        "_event_at", F.when(F.col("_events") > 0, time_us)
    )
    stats = with_event_time.withColumns(
        {
            "nearby": count_events_up_to(tolerance_us - 1)
            - count_events_up_to(-tolerance_us),
            "_before": F.max("_event_at").over(window),
            "_after": F.expr("lead(_event_at) IGNORE NULLS").over(window),
        }
    )
    nearest_us = F.when(
        prev_event_us.isNull() | (next_event_us - time_us < time_us - prev_event_us),
        next_event_us,
    ).otherwise(prev_event_us)
    nearest = F.when(F.col("nearby") > 0, from_epoch_micros(nearest_us))
    return stats.filter("_asked").select(
        key, time_us, "nearby", nearest.alias("nearest")
    )


def with_nearby_events(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tolerance: timedelta,
    block: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Add statistics on the events with the same key less than ``tolerance`` from each row.

    ``nearby`` is the number of such events. ``nearest`` is the timestamp of the closest one, with
    ties going to the earlier event. Both DataFrames must have the ``key`` and ``time`` columns;
    rows with a null in either are dropped.

    This avoids a pairwise range join. Both sides are aggregated to one row per key and timestamp,
    the timeline is partitioned into blocks, and the count is the difference of two running sums.
    """
    tolerance_us = duration_micros(tolerance)
    width_us = duration_micros(max(block, 2 * tolerance))
    rows = _located(rows, key, time)
    timeline = _build_timeline(
        rows, _located(events, key, time), key, tolerance_us, width_us
    )
    return rows.join(
        _compute_nearby_stats(timeline, key, tolerance_us), [key, "_at"]
    ).drop("_at")
