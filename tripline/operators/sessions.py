"""Gap-based sessionization. A burst is a run of events for one key within an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import window_start
from tripline.operators.joins import join_null_safe

GAPS_PER_BLOCK = 4096


def events_to_bursts(events_df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Convert each timestamped event to a burst with ``first_time``, ``last_time`` and ``events``."""
    return events_df.filter(F.col(time).isNotNull()).select(
        *keys,
        F.col(time).alias("first_time"),
        F.col(time).alias("last_time"),
        F.lit(1).cast("bigint").alias("events"),
    )


def _aggregate_bursts(bursts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return bursts_df.groupBy(*group_cols).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"),
    )


def _merge_bursts_within_groups(
    bursts_df: DataFrame, group_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bursts_df.withColumn(
        "_after_pause", F.col("first_time") > previous_end + F.lit(gap)
    )
    sessionized_df = flagged_df.withColumn(
        "_session", F.count_if("_after_pause").over(window)
    )
    return _aggregate_bursts(sessionized_df, [*group_cols, "_session"]).drop("_session")


def merge_bursts(
    bursts_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's bursts into sessions when they are at most ``gap`` apart.

    Spark's ``session_window`` sorts all rows of a key in one task. To avoid that skew, bursts that
    start in the same ``gap``-sized time slot are pre-aggregated before the shuffle, then merged
    within blocks of slots. Only sessions that may extend into another block, about two per block,
    are shuffled to a single task per key.
    """
    slots_df = _aggregate_bursts(
        bursts_df.withColumn("_slot", window_start(F.col("first_time"), gap)),
        [*keys, "_slot"],
    )
    block_keys = [*keys, "_block"]
    slots_df = slots_df.withColumn(
        "_block", window_start(F.col("_slot"), gap * GAPS_PER_BLOCK)
    )

    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries_df = _aggregate_bursts(slots_df, block_keys).select(
        *block_keys,
        F.max("last_time")
        .over(cross_block_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        F.lead("first_time").over(cross_block_window).alias("_after"),
    )
    may_span_blocks = (F.col("first_time") <= F.col("_before") + F.lit(gap)) | (
        F.col("last_time") + F.lit(gap) >= F.col("_after")
    )
    local_df = join_null_safe(
        _merge_bursts_within_groups(slots_df, block_keys, gap),
        boundaries_df,
        block_keys,
        "left",
    )
    regrouped_df = local_df.withColumn(
        "_lane", F.when(may_span_blocks, None).otherwise(F.col("_block"))
    )
    return _merge_bursts_within_groups(regrouped_df, [*keys, "_lane"], gap).drop(
        "_lane"
    )
