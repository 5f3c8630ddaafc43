"""Running and windowed counts of ride messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.ranking import deduplicate
from tripline.plans.streams.messages import (
    DELIMITED_RIDE_SCHEMA,
    DROPOFF_SCHEMA,
    POSITION_COLUMNS,
    create_backfill_run,
    get_recorded_topic,
)
from tripline.schemas import TIME, LONG
from tripline.streaming.codecs import decode_delimited, decode_json
from tripline.streaming.counts import (
    counts_to_messages,
    count_with_grace,
    maintain_running_counts,
    publish_count_changelog,
)
from tripline.streaming.runs import StreamRun, await_queries
from tripline.streaming.sinks import LiveTable
from tripline.streaming.topics import FolderTopic, Topic, read_stream_without_rate_limit
from tripline.streaming.windows import aggregate_by_window

CARD_AND_CASH_PAYMENT_TYPES = ("1", "2")


def count_vendors_and_payments(
    source: Topic, run: StreamRun, view: str
) -> StreamingQuery:
    """Maintain a view of ride counts per vendor and per card or cash payment, using one query."""
    payment_type = F.when(
        F.col("payment_type").isin(*CARD_AND_CASH_PAYMENT_TYPES), F.col("payment_type")
    )
    counters = F.create_map(
        F.lit("vendor"), F.col("vendorid"), F.lit("payment_type"), payment_type
    )
    events = (
        decode_json(source.stream(run), DROPOFF_SCHEMA)
        .select(F.explode(counters).alias("counter", "group_value"))
        .filter(F.col("group_value").isNotNull())
    )
    return maintain_running_counts(events, events.columns, view, run)


def count_vendor_rides(
    source: Topic,
    output: Topic,
    run: StreamRun,
    view: str = "rides_per_vendor",
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    lateness: timedelta | None = None,
) -> list[StreamingQuery]:
    """Publish sliding-window counts of delimited rides per vendor, and maintain running totals.

    Without ``lateness`` there is no watermark: late rides are never dropped, and the state grows
    by one row per vendor and slide interval.
    """

    def read_rides(query_run: StreamRun) -> DataFrame:
        records = (
            source.stream(query_run)
            if lateness is None
            else read_stream_without_rate_limit(source, query_run)
        )
        return decode_delimited(records, DELIMITED_RIDE_SCHEMA)

    windows_run = run.part("windows")
    totals_run = run.part("totals")
    time_col = "tpep_pickup_datetime"
    trip_count = F.count("*").alias("trips")
    counts = aggregate_by_window(
        read_rides(windows_run),
        time_col,
        length,
        ["vendor_id"],
        [trip_count],
        slide,
        lateness,
    )
    messages = counts_to_messages(counts, "vendor_id", "trips")
    return [
        windows_run.for_each_batch(messages, output.publish, mode="update"),
        maintain_running_counts(
            read_rides(totals_run), ["vendor_id"], view, totals_run
        ),
    ]


def count_every_ride(source: Topic, output: Topic, run: StreamRun) -> StreamingQuery:
    """Publish a changelog of running counts per key, with one update for each keyed ride."""
    return publish_count_changelog(source.stream(run), output, run)


def keep_window_counts(
    source: Topic,
    output: Topic,
    path: str,
    run: StreamRun,
    length: timedelta = timedelta(seconds=10),
    grace: timedelta = timedelta(seconds=5),
) -> LiveTable:
    """Publish early and updated window counts per key, and store the latest counts in a table."""
    return count_with_grace(source.stream(run), path, output, run, length, grace)


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded dropoffs into a view of running counts and query it with SQL."""
    _, run = create_backfill_run(spark, "running-counts")
    source = get_recorded_topic(spark, data_dir, "ride_dropoffs")
    await_queries(count_vendors_and_payments(source, run, "ride_counts"))
    return spark.sql("SELECT counter, group_value, records FROM ride_counts")


def stream_vendor_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded delimited rides and return the latest message per vendor and window."""
    output_dir, run = create_backfill_run(spark, "vendor-counts")
    output = FolderTopic(spark, f"{output_dir}/topic", "vendor_counts")
    await_queries(
        *count_vendor_rides(
            get_recorded_topic(spark, data_dir, "rides_csv"), output, run
        )
    )
    window_bounds = {
        name: F.col("headers")[name].cast(TIME)
        for name in ("window_start", "window_end")
    }
    messages = output.read().withColumns(window_bounds)
    return deduplicate(
        messages, ["window_start", "msg_key"], [F.desc("msg_offset")]
    ).select(
        *window_bounds,
        F.col("msg_key").cast(LONG).alias("vendor_id"),
        F.col("msg_value").cast(LONG).alias("trips"),
        "msg_key",
        "msg_value",
    )


def stream_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of the recorded dropoffs per location and return the changelog."""
    output_dir, run = create_backfill_run(spark, "count-changelog")
    output = FolderTopic(spark, f"{output_dir}/topic", "location_counts")
    await_queries(
        count_every_ride(
            get_recorded_topic(spark, data_dir, "ride_dropoffs"), output, run
        )
    )
    running_count = F.col("msg_value").cast(LONG).alias("running_count")
    return output.read().select(*POSITION_COLUMNS, "msg_key", running_count)


def stream_window_counts_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded dropoffs per location in 10-second windows with a 5-second grace period."""
    output_dir, run = create_backfill_run(spark, "window-counts")
    source = get_recorded_topic(spark, data_dir, "ride_dropoffs")
    output = FolderTopic(spark, f"{output_dir}/topic", "window_counts")
    streaming_table = keep_window_counts(source, output, f"{output_dir}/counts", run)
    return streaming_table.when_finished().drop("closed_by")
