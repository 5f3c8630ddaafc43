"""Streaming sessionization into a table that includes open sessions.

Spark's ``session_window`` emits a session only after it closes and processes each key in a single
task. This module instead merges each micro-batch with the stored sessions using
``operators.sessions``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.sessions import events_to_bursts, merge_bursts
from tripline.session import cached
from tripline.sources.tables import ParquetTable, closed_by, get_open_closed_table
from tripline.streaming.runs import MicroBatch, StreamRun
from tripline.streaming.sinks import LiveTable
from tripline.streaming.state import RotatingStateStore


def _collect_affected_days(bursts: DataFrame, gap: timedelta) -> list[date]:
    start = F.col("first_time") - F.lit(gap)
    end = F.col("last_time") + F.lit(gap)
    days_df = bursts.select(F.explode(F.sequence(start.cast("date"), end.cast("date"))))
    return sorted(day for (day,) in days_df.distinct().collect())


def _overlaps_days(days: Sequence[date]) -> Column:
    """Build a predicate for sessions that overlap any of the days, pruning earlier partitions."""
    days_array = F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>")
    first_day = F.col("first_time").cast("date")
    last_day = F.col("day")
    return (last_day >= days[0]) & F.exists(
        days_array, lambda day: day.between(first_day, last_day)
    )


def maintain_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    path: str,
    run_config: StreamRun,
) -> LiveTable:
    """Maintain a sessions table in which an event, however late, can extend or merge sessions.

    Each session has its keys, ``first_time``, ``last_time`` and an ``events`` count. The result is
    independent of event order and batch boundaries. The table is partitioned by session end date,
    and each batch merges only the sessions that overlap days within one gap of its events.
    """
    spark = events.sparkSession
    bursts = events_to_bursts(events, keys, time_col)
    staging_store = RotatingStateStore(
        spark, f"{run_config.checkpoint}/merged", bursts.schema
    )
    table = ParquetTable.by_time(spark, path, bursts.schema, "last_time", "day")

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            if not (days := _collect_affected_days(batch_df, gap)):
                return
            # Stage the result before modifying the table, so that a replay does not double count.
            if not staging_store.was_saved_by(batch.number):
                candidates_df = batch_df.unionByName(table.read(_overlaps_days(days)))
                staging_store.save(merge_bursts(candidates_df, keys, gap), batch.number)
        table.delete(_overlaps_days(days), then_insert=staging_store.latest())

    return LiveTable(run_config.for_each_batch(bursts, merge_batch), table)


def maintain_sessions_with_watermark(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    lateness: timedelta,
    path: str,
    run_config: StreamRun,
) -> LiveTable:
    """Like ``maintain_sessions``, but with bounded lateness, using ``get_open_closed_table``.

    The watermark is the maximum event time of previous batches minus ``lateness``. Older events are
    dropped, and a session closes once no future event can extend it. Closed sessions are written
    once and evicted from state, so a batch processes only its own events and the open sessions.
    """
    spark = events.sparkSession
    bursts = events_to_bursts(events, keys, time_col)
    state_store = RotatingStateStore(
        spark, f"{run_config.checkpoint}/sessions", bursts.schema
    )
    table = get_open_closed_table(spark, path, bursts.schema)

    def get_watermark(sessions: DataFrame) -> Column:
        # The session with the latest event is always open, so the state determines the watermark.
        return sessions.agg(F.max("last_time") - F.lit(lateness)).scalar()

    def is_open(sessions: DataFrame) -> Column:
        return F.col("last_time") + F.lit(gap) >= get_watermark(sessions)

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_state = state_store.before(batch.number)
        is_on_time = F.coalesce(
            F.col("first_time") >= get_watermark(previous_state), F.lit(True)
        )
        with cached(batch_df):
            candidates_df = batch_df.filter(is_on_time).unionByName(
                previous_state.filter(is_open(previous_state))
            )
            sessions = state_store.save(
                merge_bursts(candidates_df, keys, gap), batch.number
            )
        partition = closed_by(is_open(sessions), batch.label)
        table.replace_partitions(sessions.withColumn("closed_by", partition))

    return LiveTable(run_config.for_each_batch(bursts, merge_batch), table)
