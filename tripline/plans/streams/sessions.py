"""Sessionization of the ride streams: payment sessions and route streaks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.ranking import deduplicate, with_ranks
from tripline.plans.streams.messages import (
    DROPOFF_SCHEMA,
    create_backfill_run,
    get_recorded_topic,
)
from tripline.schemas import TIME, LONG, layout
from tripline.streaming.codecs import decode_json
from tripline.streaming.runs import StreamRun
from tripline.streaming.sessions import (
    maintain_sessions,
    maintain_sessions_with_watermark,
)
from tripline.streaming.sinks import LiveTable
from tripline.streaming.topics import Topic, read_stream_without_rate_limit

PAYMENT_SESSION_GAP = timedelta(seconds=60)
ROUTE_KEY = ("pulocationid", "dolocationid")
ROUTE_SCHEMA = layout(PULocationID=LONG, DOLocationID=LONG, lpep_dropoff_datetime=TIME)


def keep_payment_sessions(
    source: Topic, path: str, run: StreamRun, gap: timedelta = PAYMENT_SESSION_GAP
) -> LiveTable:
    """Maintain session windows per payment type by record time. Late records are never dropped."""
    payments = decode_json(source.stream(run), DROPOFF_SCHEMA).dropna(
        subset="payment_type"
    )
    return maintain_sessions(payments, ["payment_type"], "record_time", gap, path, run)


def keep_route_streaks(
    source: Topic,
    path: str,
    run: StreamRun,
    gap: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(seconds=5),
) -> LiveTable:
    """Maintain session windows (streaks) of green trips per route by dropoff time."""
    trips = decode_json(
        read_stream_without_rate_limit(source, run), ROUTE_SCHEMA
    ).dropna(subset=ROUTE_KEY)
    time_col = "lpep_dropoff_datetime"
    return maintain_sessions_with_watermark(
        trips, ROUTE_KEY, time_col, gap, lateness, path, run
    )


def rank_streaks(streaks: DataFrame) -> DataFrame:
    """Select each route's streak with the most trips (earliest on a tie) and rank by trip count."""
    longest_streaks = deduplicate(streaks, ROUTE_KEY, [F.desc("events"), "first_time"])
    return with_ranks(longest_streaks, "events").select(
        *ROUTE_KEY,
        F.col("first_time").alias("first_dropoff"),
        F.col("last_time").alias("last_dropoff"),
        F.col("events").alias("trips"),
        F.col("rank").alias("streak_rank"),
    )


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded dropoffs per payment type in sessions with a 60-second inactivity gap."""
    output_dir, run = create_backfill_run(spark, "payment-sessions")
    source = get_recorded_topic(spark, data_dir, "ride_dropoffs")
    sessions = keep_payment_sessions(
        source, f"{output_dir}/sessions", run
    ).when_finished()
    return sessions.select(
        "payment_type",
        F.col("first_time").alias("session_start"),
        (F.col("last_time") + F.lit(PAYMENT_SESSION_GAP)).alias("session_end"),
        F.col("events").alias("records"),
    )


def stream_longest_route_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by their longest streak of trips in the recorded green rides."""
    output_dir, run = create_backfill_run(spark, "route-streaks")
    source = get_recorded_topic(spark, data_dir, "green_rides")
    return rank_streaks(
        keep_route_streaks(source, f"{output_dir}/streaks", run).when_finished()
    )
