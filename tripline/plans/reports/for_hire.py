"""Repartition high-volume for-hire trips as Parquet and derive dates and base codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import base_code
from tripline.operators.shaping import select_and_cast
from tripline.schemas import HIGH_VOLUME_TRIPS_SCHEMA
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import store


def code_high_volume_trips(
    trips: DataFrame, path: str, file_count: int = 24
) -> DataFrame:
    """Rewrite trips as evenly sized files for parallel reads, then derive base codes and dates."""
    return store(
        select_and_cast(trips, HIGH_VOLUME_TRIPS_SCHEMA), path, file_count
    ).select(
        base_code(F.col("dispatching_base_num")).alias("base_id"),
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
        F.col("dropoff_datetime").cast("date").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def high_volume_base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the pickup date, dropoff date and dispatching base code of each high-volume trip."""
    trips = read_table(spark, data_dir, "fhv_trips").filter(
        F.col("file_layout") == "fhvhv"
    )
    return code_high_volume_trips(trips, new_scratch_path(spark, "high-volume-trips"))
