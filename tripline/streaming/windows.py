"""Event-time windows and joins using Spark watermarks, plus per-partition lateness tracking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.times import (
    epoch_micros,
    epoch_millis,
    from_epoch_micros,
    duration_micros,
    window_start,
)
from tripline.operators.joins import interval_join
from tripline.operators.merges import delete_insert
from tripline.operators.running import offset_block, with_preceding_max
from tripline.operators.shaping import with_pushdown_barrier
from tripline.session import cached
from tripline.sources.tables import closed_by, get_open_closed_table
from tripline.streaming.runs import MicroBatch, StreamRun
from tripline.streaming.sinks import LiveTable
from tripline.streaming.state import RotatingStateStore

# Spark's watermark starts at 1970 and drops older events, even in the first micro-batch. Event
# times are therefore shifted 2,000 years ahead internally, so query progress shows 2020 as 4020.
_EVENT_TIME_SHIFT = timedelta(days=730_485)


def _format_duration(duration: timedelta) -> str:
    return f"{duration_micros(duration)} microseconds"


def _with_event_time(
    events: DataFrame, time_col: str, lateness: timedelta | None, output_col: str
) -> DataFrame:
    """Add the wall-clock ``time_col`` as a shifted event timestamp, dropping rows where it is null.

    If ``lateness`` is given, add a watermark with that delay. The watermark advances between
    micro-batches, so a backlog must arrive in a single batch: see
    ``topics.read_stream_without_rate_limit``.
    """
    shifted_time = F.timestamp_micros(
        epoch_micros(F.col(time_col)) + duration_micros(_EVENT_TIME_SHIFT)
    )
    timed_df = with_pushdown_barrier(events, output_col, shifted_time).filter(
        F.col(output_col).isNotNull()
    )
    return (
        timed_df
        if lateness is None
        else timed_df.withWatermark(output_col, _format_duration(lateness))
    )


def _to_wall_clock_time(event_time_col: str) -> Column:
    return from_epoch_micros(
        F.unix_micros(event_time_col) - duration_micros(_EVENT_TIME_SHIFT)
    )


def aggregate_by_window(
    events: DataFrame,
    time_col: str,
    window_duration: timedelta,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate a streaming or static DataFrame by ``window_start``, ``window_end`` and keys.

    Windows are tumbling unless ``slide`` is given. A window closes, and its state is evicted, once
    event time is ``lateness`` past its end; without ``lateness`` windows never close.
    """
    slide = slide or window_duration
    window = F.window(
        "_instant",
        _format_duration(window_duration),
        _format_duration(slide),
        _format_duration(_EVENT_TIME_SHIFT % slide),
    )
    timed_df = _with_event_time(events, time_col, lateness, "_instant")
    aggregated_df = timed_df.groupBy(window, *keys).agg(*aggregates)
    return aggregated_df.select(
        _to_wall_clock_time("window.start").alias("window_start"),
        _to_wall_clock_time("window.end").alias("window_end"),
        *aggregated_df.columns[1:],
    )


def upsert_window_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    lateness: timedelta,
    path: str,
    run_config: StreamRun,
) -> LiveTable:
    """Upsert an ``aggregate_by_window`` stream into an open/closed table, by window and keys.

    The aggregates must include ``newest``, the maximum event time. A window is closed, and written
    for the last time, by the batch that advances event time ``lateness`` past its end. See
    ``get_open_closed_table`` for the table layout.
    """
    state_store = RotatingStateStore(
        aggregated_df.sparkSession,
        f"{run_config.checkpoint}/windows",
        aggregated_df.schema,
    )
    table = get_open_closed_table(
        aggregated_df.sparkSession, path, aggregated_df.drop("newest").schema
    )

    def is_open(windows: DataFrame) -> Column:
        # The window with the latest event is always open, so the state determines the watermark.
        watermark = windows.agg(F.max("newest") - F.lit(lateness)).scalar()
        return F.coalesce(F.col("window_end") > watermark, F.lit(True))

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_state = state_store.before(batch.number)
        with cached(batch_df):
            merged_df = delete_insert(previous_state, batch_df, ["window_start", *keys])
            windows = state_store.save(
                merged_df.filter(is_open(previous_state)), batch.number
            )
        partition = closed_by(is_open(windows), batch.label)
        table.replace_partitions(
            windows.withColumn("closed_by", partition).drop("newest")
        )

    # Each batch closes its own windows, so no-data micro-batches are unnecessary.
    query = replace(run_config, idle_batches=False).for_each_batch(
        aggregated_df, upsert_batch, mode="update"
    )
    return LiveTable(query, table)


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    event_time_cols: tuple[str, str],
    tolerance: timedelta,
    record_window: timedelta,
    grace_period: timedelta,
    num_salts: int,
) -> DataFrame:
    """Apply ``interval_join`` to streams, also requiring record times within ``record_window``.

    A record is buffered for matching until the record window and the grace period have elapsed.
    ``num_salts`` must not change for the lifetime of the checkpoint.
    """
    left = _with_event_time(left, "record_time", grace_period, "_left_sent").drop(
        "record_time"
    )
    right = _with_event_time(right, "record_time", grace_period, "_right_sent").drop(
        "record_time"
    )
    left_time = F.col("_left_sent")
    max_delta = F.lit(record_window)
    within_window = F.col("_right_sent").between(
        left_time - max_delta, left_time + max_delta
    )
    joined_df = interval_join(
        left, right, on & within_window, event_time_cols, tolerance, num_salts
    )
    return joined_df.drop("_left_sent", "_right_sent")


def with_stream_time(records: DataFrame, time_col: str) -> DataFrame:
    """Add ``stream_time``: the maximum ``time_col`` at lower offsets in the record's partition."""
    max_cols = {"stream_time": F.col(time_col)}
    block = offset_block("msg_offset")
    return with_preceding_max(
        records, ["partition_id"], ["msg_offset"], max_cols, block
    )


def is_window_closed(
    event_time: Column,
    stream_time: Column,
    window_duration: timedelta,
    grace_period: timedelta,
) -> Column:
    """Return whether ``stream_time`` has reached the event's window end plus grace; never null."""
    return F.coalesce(
        stream_time
        >= window_start(event_time, window_duration)
        + F.lit(window_duration + grace_period),
        F.lit(False),
    )


def audit_lateness(
    records: DataFrame,
    time_col: str,
    window_duration: timedelta,
    watermark_delay: timedelta,
) -> DataFrame:
    """Add ``lateness_ms`` and a ``verdict`` (on_time, late or dropped) to recorded events.

    This shows which events the given window duration and watermark delay would drop if the
    watermark advanced after every record, the worst case for a job that advances it between batches.
    """
    event_time = F.col(time_col)
    stream_time = F.col("stream_time")
    verdict = (
        F.when(
            is_window_closed(event_time, stream_time, window_duration, watermark_delay),
            "dropped",
        )
        .when(stream_time > event_time, "late")
        .otherwise("on_time")
    )
    lateness_ms = F.greatest(
        epoch_millis(stream_time) - epoch_millis(event_time), F.lit(0)
    )
    timed_df = with_stream_time(records.filter(event_time.isNotNull()), time_col)
    return timed_df.withColumns({"lateness_ms": lateness_ms, "verdict": verdict}).drop(
        "stream_time"
    )
