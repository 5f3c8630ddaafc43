"""Stream-stream join of dropoffs and pickups."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.plans.reports.demand import MATCH_TOLERANCE
from tripline.plans.streams.messages import (
    DROPOFF_SCHEMA,
    PICKUP_SCHEMA,
    create_backfill_run,
    get_recorded_topic,
)
from tripline.schemas import TEXT, TIME, LONG, layout
from tripline.streaming.codecs import decode_json, encode_messages
from tripline.streaming.runs import StreamRun, await_queries
from tripline.streaming.topics import FolderTopic, Topic, read_stream_without_rate_limit
from tripline.streaming.windows import stream_interval_join

MATCH_SCHEMA = layout(
    dropoff_partition=LONG,
    dropoff_offset=LONG,
    pickup_partition=LONG,
    pickup_offset=LONG,
    vendor_id=TEXT,
    pulocationid=LONG,
    pickup_time=TIME,
    last_dropoff_time=TIME,
)


def publish_matches(
    dropoffs: Topic,
    pickups: Topic,
    output: Topic,
    run: StreamRun,
    record_window: timedelta = timedelta(minutes=20),
    grace: timedelta = timedelta(minutes=5),
    salts: int | None = None,
) -> StreamingQuery:
    """Join dropoffs to pickups at the same location within ``MATCH_TOLERANCE`` and publish them.

    Each match is a JSON message with ``MATCH_SCHEMA``, keyed by location.

    The join is salted to handle skew: dropoffs for a hot location and hour are spread across
    ``salts`` tasks, and the pickups are replicated to each. ``salts`` defaults to the square root
    of the number of state partitions, so it scales with the cluster. Restarts reuse the value from
    the first run.
    """
    num_partitions = run.partitions or int(
        output.spark.conf.get("spark.sql.shuffle.partitions")
    )
    salts = run.pinned(
        output.spark, "salts", salts or math.ceil(math.sqrt(num_partitions))
    )
    dropoff_events = decode_json(
        read_stream_without_rate_limit(dropoffs, run), DROPOFF_SCHEMA
    ).select(
        "record_time",
        F.col("partition_id").alias("dropoff_partition"),
        F.col("msg_offset").alias("dropoff_offset"),
        F.col("msg_key").alias("dropoff_location"),
        F.col("vendorid").alias("vendor_id"),
        F.col("tpep_dropoff_datetime").alias("last_dropoff_time"),
    )
    pickup_events = decode_json(
        read_stream_without_rate_limit(pickups, run), PICKUP_SCHEMA
    ).select(
        "record_time",
        F.col("partition_id").alias("pickup_partition"),
        F.col("msg_offset").alias("pickup_offset"),
        "pulocationid",
        F.col("tpep_pickup_datetime").alias("pickup_time"),
    )
    join_condition = F.col("dropoff_location") == F.col("pulocationid").cast(TEXT)
    time_cols = ("last_dropoff_time", "pickup_time")
    matches = stream_interval_join(
        dropoff_events,
        pickup_events,
        join_condition,
        time_cols,
        MATCH_TOLERANCE,
        record_window,
        grace,
        salts,
    )
    return run.for_each_batch(
        encode_messages(matches, "pulocationid", MATCH_SCHEMA.names), output.publish
    )


def stream_dropoff_pickup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recorded pickup to vendors' dropoffs at the same location around the same time."""
    output_dir, run = create_backfill_run(spark, "ride-matches")
    dropoffs = get_recorded_topic(spark, data_dir, "ride_dropoffs")
    pickups = get_recorded_topic(spark, data_dir, "ride_pickups")
    output = FolderTopic(spark, f"{output_dir}/topic", "ride_matches")
    await_queries(publish_matches(dropoffs, pickups, output, run))
    return (
        output.read()
        .select(F.from_json("msg_value", MATCH_SCHEMA).alias("match"))
        .select("match.*")
    )
