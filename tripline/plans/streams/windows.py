"""Event-time window aggregations of trips and revenue in the ride stream, and a late data audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.ranking import deduplicate
from tripline.plans.streams.messages import (
    POSITION_COLUMNS,
    create_backfill_run,
    decode_rides,
    get_recorded_topic,
)
from tripline.schemas import LONG, layout, get_column_types
from tripline.session import materialize
from tripline.streaming.runs import MicroBatch, StreamRun
from tripline.streaming.sinks import AppendTable, LiveTable
from tripline.streaming.topics import Topic, read_stream_without_rate_limit
from tripline.streaming.windows import (
    upsert_window_aggregates,
    audit_lateness,
    aggregate_by_window,
)

ALLOWED_LATENESS = timedelta(seconds=5)


def _build_revenue_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_trips"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def keep_window_revenue(
    source: Topic,
    path: str,
    run: StreamRun,
    length: timedelta = timedelta(hours=1),
    slide: timedelta | None = None,
    keys: Sequence[str] = ("pulocationid",),
    lateness: timedelta = ALLOWED_LATENESS,
) -> LiveTable:
    """Upsert ``num_trips`` and ``total_revenue`` per pickup-time window and key into a table.

    The table includes open windows, which are updated until ``lateness`` after their end. Each
    micro-batch rewrites only the open windows; ``closed_by`` distinguishes them from closed ones.
    """
    aggregates = [
        *_build_revenue_aggregates(),
        F.max("pickup_datetime").alias("newest"),
    ]
    rides = decode_rides(read_stream_without_rate_limit(source, run))
    totals = aggregate_by_window(
        rides, "pickup_datetime", length, keys, aggregates, slide, lateness
    )
    return upsert_window_aggregates(totals, keys, lateness, path, run)


def send_closed_windows(
    source: Topic,
    path: str,
    run: StreamRun,
    length: timedelta = timedelta(hours=1),
    delay: timedelta = ALLOWED_LATENESS,
    delivery: int | None = None,
) -> LiveTable:
    """Append trips and revenue per window and pickup location once, when the window closes.

    A window closes when the watermark (the latest pickup time minus ``delay``) reaches its end;
    rides that arrive for it later are dropped. A run that stops after catching up first emits all
    windows closed by its input. ``closed_by`` is the ``delivery`` number being processed if given,
    and the micro-batch number otherwise.
    """
    rides = decode_rides(read_stream_without_rate_limit(source, run))
    keys = ["pulocationid"]
    totals = aggregate_by_window(
        rides,
        "pickup_datetime",
        length,
        keys,
        _build_revenue_aggregates(),
        lateness=delay,
    )
    table = AppendTable(
        source.spark, path, layout(**get_column_types(totals.schema), closed_by=LONG)
    )

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        closed_by = F.lit(batch.number if delivery is None else delivery).cast(LONG)
        table.append(batch_df.withColumn("closed_by", closed_by), batch.label)

    return LiveTable(run.for_each_batch(totals, append_batch), table)


def get_daily_peak_windows(windows: DataFrame) -> DataFrame:
    """Return the window with the most trips per start date (``peak_date``), earliest on a tie."""
    with_date = windows.select(
        F.col("window_start").cast("date").alias("peak_date"), "*"
    )
    return deduplicate(with_date, ["peak_date"], [F.desc("num_trips"), "window_start"])


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded rides into a table of trips and revenue per hour and pickup location."""
    output_dir, run = create_backfill_run(spark, "hourly-revenue")
    streaming_table = keep_window_revenue(
        get_recorded_topic(spark, data_dir, "rides"), f"{output_dir}/hours", run
    )
    return streaming_table.when_finished().drop("window_end", "closed_by")


def stream_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest one-hour window in the recorded rides, sliding by 15 minutes."""
    output_dir, run = create_backfill_run(spark, "peak-hour")
    source = get_recorded_topic(spark, data_dir, "rides")
    slide = timedelta(minutes=15)
    streaming_table = keep_window_revenue(
        source, f"{output_dir}/hours", run, slide=slide, keys=()
    )
    return get_daily_peak_windows(streaming_table.when_finished().drop("closed_by"))


def message_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded ride as on time, late or dropped, assuming 10-second windows."""
    rides = decode_rides(get_recorded_topic(spark, data_dir, "rides").read())
    # Materialize because the audit reads its input twice and decoding dominates the cost.
    events = materialize(
        rides.select(*POSITION_COLUMNS, F.col("pickup_datetime").alias("event_time"))
    )
    return audit_lateness(events, "event_time", timedelta(seconds=10), ALLOWED_LATENESS)
