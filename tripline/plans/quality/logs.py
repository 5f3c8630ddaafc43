"""Audits of the run log and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.audits import find_overlapping_intervals, find_sequence_gaps
from tripline.sources.dataset import read_table


def overlapping_flow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while an earlier run of the same flow was still in progress."""
    runs_df = read_table(spark, data_dir, "flow_runs").drop("run_state")
    return find_overlapping_intervals(
        runs_df, ["flow_namespace", "flow_name"], "started_at", "ended_at", "run_id"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps within each topic partition, which may indicate lost messages."""
    partition_columns = ["topic", "partition_id"]
    offsets_df = read_table(spark, data_dir, "ride_messages").select(
        *partition_columns, "msg_offset"
    )
    return (
        find_sequence_gaps(offsets_df, partition_columns, "msg_offset")
        .withColumnRenamed("previous", "previous_offset")
        .withColumn(
            "missing_offsets", F.col("msg_offset") - F.col("previous_offset") - 1
        )
    )
