"""Streaming counts whose results do not depend on micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.times import window_start
from tripline.operators.running import offset_block, with_row_number
from tripline.operators.shaping import union_all
from tripline.schemas import TEXT, TIME, LONG, layout, get_column_types
from tripline.session import cached, run_concurrently
from tripline.sources.tables import (
    OPEN_PARTITION,
    ParquetTable,
    closed_by,
    get_open_closed_table,
)
from tripline.streaming.runs import MicroBatch, StreamRun
from tripline.streaming.sinks import LiveTable
from tripline.streaming.state import RotatingStateStore
from tripline.streaming.topics import Topic
from tripline.streaming.windows import is_window_closed, with_stream_time

WINDOW_COUNTS_SCHEMA = layout(
    window_start=TIME, window_end=TIME, msg_key=TEXT, records=LONG
)
_WINDOW_KEY = ["window_start", "msg_key"]

# A query on the running counts view must finish within this many micro-batches, after which its
# snapshot is overwritten.
NUM_VIEW_SNAPSHOTS = 30


def counts_to_messages(counts: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Convert window counts to messages with a string key and count, and window bounds as headers."""
    bound_cols = ["window_start", "window_end"]
    headers = F.map_from_arrays(
        F.lit(bound_cols), F.array(*bound_cols).cast("array<string>")
    )
    return counts.select(
        F.col(key_col).cast("string").alias("msg_key"),
        F.col(count_col).cast("string").alias("msg_value"),
        headers.alias("headers"),
    )


def maintain_running_counts(
    events: DataFrame, keys: Sequence[str], view_name: str, run_config: StreamRun
) -> StreamingQuery:
    """Maintain a running ``records`` count per key and expose it as the temp view ``view_name``.

    The view always points to a complete snapshot of the counts, which is retained for
    ``NUM_VIEW_SNAPSHOTS`` batches.
    """
    spark = events.sparkSession
    counts = events.groupBy(*keys).agg(F.count("*").alias("records"))
    snapshots = RotatingStateStore(
        spark, f"{run_config.checkpoint}/counts", counts.schema, NUM_VIEW_SNAPSHOTS
    )

    def refresh_view(batch_df: DataFrame, batch: MicroBatch) -> None:
        snapshots.save(batch_df, batch.number)
        # batch_df belongs to the query's own session, which is not visible to SQL clients.
        snapshots.latest().createOrReplaceTempView(view_name)

    snapshots.latest().createOrReplaceTempView(view_name)
    return run_config.for_each_batch(counts, refresh_view, mode="complete")


def _filter_keyed_records(records: DataFrame) -> DataFrame:
    """Select the partition, offset, time and key of records with a non-null key and value."""
    non_null_df = records.filter(
        F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
    )
    return non_null_df.select("partition_id", "msg_offset", "record_time", "msg_key")


def publish_count_changelog(
    records: DataFrame, output_topic: Topic, run_config: StreamRun
) -> StreamingQuery:
    """Publish the running count of the record's key for every keyed record: 1, 2, 3 and so on.

    A streaming aggregation would emit only one update per key and batch. Records are counted in
    order of offset, then partition, and each update keeps the partition and offset of its record.
    """
    spark = records.sparkSession
    state_store = RotatingStateStore(
        spark, f"{run_config.checkpoint}/counts", layout(msg_key=TEXT, seen=LONG)
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_counts = state_store.before(batch.number)
        order_by = ["msg_offset", "partition_id"]
        block = offset_block("msg_offset")
        numbered_df = with_row_number(
            batch_df, ["msg_key"], order_by, "in_batch", block
        )
        running_count = F.col("in_batch") + F.coalesce("seen", F.lit(0))
        updates = numbered_df.join(previous_counts, "msg_key", "left").select(
            *batch_df.columns, running_count.cast("string").alias("msg_value")
        )
        totals = (
            batch_df.select("msg_key", F.lit(1).alias("seen"))
            .unionByName(previous_counts)
            .groupBy("msg_key")
            .agg(F.sum("seen").alias("seen"))
        )
        publish = partial(output_topic.publish, updates, batch)
        run_concurrently(
            spark, [publish, partial(state_store.save, totals, batch.number)]
        )

    return run_config.for_each_batch(_filter_keyed_records(records), process_batch)


def _count_within_grace(
    records: DataFrame,
    stream_times: DataFrame,
    window_duration: timedelta,
    grace_period: timedelta,
) -> DataFrame:
    """Count the records ``added`` per window and key, given the stream times before the batch."""
    record_time = F.col("record_time")
    timed_df = with_stream_time(records, "record_time").join(
        stream_times, "partition_id", "left"
    )
    return (
        timed_df.filter(
            ~is_window_closed(
                record_time,
                F.greatest("stream_time", "clock"),
                window_duration,
                grace_period,
            )
        )
        .groupBy(
            window_start(record_time, window_duration).alias("window_start"), "msg_key"
        )
        .agg(F.count("*").alias("added"))
        .withColumn("window_end", F.col("window_start") + F.lit(window_duration))
    )


def _merge_affected_partitions(
    table: ParquetTable, increments: DataFrame, is_closed: Column, batch: MicroBatch
) -> DataFrame:
    """Merge count increments with the stored counts and return the affected partitions' rows.

    These are the open partition, this batch's partition, and any partition updated by late data.
    """
    existing_df = table.read_partitions([OPEN_PARTITION])
    is_recent = F.lit(True)
    if not table.is_empty():
        is_recent = (
            F.col("window_start") >= existing_df.agg(F.min("window_start")).scalar()
        )
        if not (late_df := increments.filter(~is_recent)).isEmpty():
            matched_df = (
                table.read().join(late_df, _WINDOW_KEY, "left_semi").select("closed_by")
            )
            late_partitions = [row.closed_by for row in matched_df.distinct().collect()]
            existing_df = table.read_partitions([OPEN_PARTITION, *late_partitions])

    previous_closed_by = F.nullif(F.max("closed_by"), F.lit(OPEN_PARTITION))
    counts = (
        union_all([existing_df, increments.withColumn("records", F.col("added"))])
        .groupBy("window_start", "window_end", "msg_key")
        .agg(
            *(F.sum(c).alias(c) for c in ("records", "added")),
            previous_closed_by.alias("closed_by"),
        )
    )
    partition = F.coalesce("closed_by", closed_by(is_recent & ~is_closed, batch.label))
    return counts.withColumn("closed_by", partition)


def count_with_grace(
    records: DataFrame,
    path: str,
    output_topic: Topic,
    run_config: StreamRun,
    window_duration: timedelta,
    grace_period: timedelta,
) -> LiveTable:
    """Count keyed records in ``record_time`` windows, publishing changed counts with each batch.

    Each partition tracks its own stream time, the maximum record time it has delivered. A record is
    dropped once that time is ``grace_period`` past the end of its window. Spark's watermark cannot
    express this: it is shared by all partitions and does not advance during a batch.

    The latest counts are stored in a table from ``get_open_closed_table``. A window leaves the open
    partition once it has closed for all source partitions in a batch. After that, only a new or
    long-idle source partition can update it.
    """
    spark = records.sparkSession
    table = get_open_closed_table(spark, path, WINDOW_COUNTS_SCHEMA)
    stream_time_store = RotatingStateStore(
        spark, f"{run_config.checkpoint}/clocks", layout(partition_id=LONG, clock=TIME)
    )
    staging_schema = layout(**get_column_types(table.schema), added=LONG)
    staging_store = RotatingStateStore(
        spark, f"{run_config.checkpoint}/counts", staging_schema
    )

    def update_counts(
        batch_df: DataFrame, stream_times: DataFrame, batch: MicroBatch
    ) -> None:
        # Stage the result before modifying the table, so that a replay does not double count.
        if not staging_store.was_saved_by(batch.number):
            max_times = batch_df.groupBy("partition_id").agg(
                F.max("record_time").alias("clock")
            )
            min_stream_time = max_times.agg(F.min("clock")).scalar()
            is_closed = is_window_closed(
                F.col("window_start"), min_stream_time, window_duration, grace_period
            )
            with cached(
                _count_within_grace(
                    batch_df, stream_times, window_duration, grace_period
                )
            ) as increments:
                staging_store.save(
                    _merge_affected_partitions(table, increments, is_closed, batch),
                    batch.number,
                )
        counts = staging_store.latest()
        updates = counts_to_messages(
            counts.filter("added IS NOT NULL"), "msg_key", "records"
        )
        write_table = partial(table.replace_partitions, counts.drop("added"))
        run_concurrently(
            spark, [partial(output_topic.publish, updates, batch), write_table]
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        stream_times = stream_time_store.before(batch.number)
        observed_times = batch_df.select(
            "partition_id", F.col("record_time").alias("clock")
        ).unionByName(stream_times)
        new_stream_times = observed_times.groupBy("partition_id").agg(
            F.max("clock").alias("clock")
        )
        update_task = partial(update_counts, batch_df, stream_times, batch)
        run_concurrently(
            spark,
            [
                update_task,
                partial(stream_time_store.save, new_stream_times, batch.number),
            ],
        )

    return LiveTable(
        run_config.for_each_batch(_filter_keyed_records(records), process_batch), table
    )
