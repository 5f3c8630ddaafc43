"""Distributions of fares, totals and payment types, with per-trip ranks and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.numbers import percentage_where
from tripline.functions.times import month_start
from tripline.operators.ranking import with_percentile, with_ranks
from tripline.operators.running import with_lag_and_lead
from tripline.operators.summaries import histogram, pivot_counts
from tripline.sources.dataset import read_table

PAYMENT_CODES = range(7)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _read_green_totals(
    spark: SparkSession, data_dir: str, extra_column: str
) -> DataFrame:
    return read_table(spark, data_dir, "green_trips").select(
        extra_column, "total_amount"
    )


def trip_total_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and dense rank of green trips by total amount, for n-th largest lookups."""
    trips = _read_green_totals(spark, data_dir, "lpep_pickup_datetime")
    ranked = with_ranks(trips.filter(F.col("total_amount").isNotNull()), "total_amount")
    return ranked.withColumnsRenamed(
        {"rank": "total_rank", "dense_rank": "total_dense_rank"}
    )


def neighbouring_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each green trip's total with the previous and next totals by pickup time."""
    pickup_column = "lpep_pickup_datetime"
    trips = _read_green_totals(spark, data_dir, pickup_column).filter(
        F.col(pickup_column).isNotNull()
    )
    with_neighbours = with_lag_and_lead(trips, "total_amount", [pickup_column])
    return with_neighbours.withColumnsRenamed(
        {"previous": "prev_total", "next": "next_total"}
    )


def location_p90_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each green trip's total with the exact 90th percentile for its pickup location."""
    trips = _read_green_totals(spark, data_dir, "pulocationid")
    return with_percentile(trips, ["pulocationid"], "total_amount", 0.9, "p90")


def approx_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of yellow trip totals per pickup location."""
    estimates = F.percentile_approx(
        "total_amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "yellow_trips")
        .filter(F.col("total_amount").isNotNull())
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trips"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of yellow fares from 0 to 100 with a bin width of 2.50."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return histogram(trips, "fare_amount", 0, 100, 40).withColumnRenamed(
        "rows", "trips"
    )


def payment_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per month and pickup location, pivoted by payment type."""
    group_keys = [
        month_start(F.col("tpep_pickup_datetime")).alias("pickup_month"),
        "pulocationid",
    ]
    trips = read_table(spark, data_dir, "yellow_trips")
    return pivot_counts(trips, group_keys, "payment_type", PAYMENT_CODES, "pay_")


def short_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count and percentage of green trips of at most one mile."""
    is_short = F.col("trip_distance") <= 1
    return (
        read_table(spark, data_dir, "green_trips")
        .groupBy(month_start(F.col("lpep_pickup_datetime")).alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_short).alias("short_trips"),
            percentage_where(is_short).alias("short_pct"),
        )
    )


def distance_fare_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 2,000 arbitrary yellow trips for a scatter plot, excluding outliers.

    The scan stops as soon as the limit is reached.
    """
    return (
        read_table(spark, data_dir, "yellow_trips")
        .filter(
            "trip_distance > 0 AND trip_distance < 30 AND fare_amount > 0 AND fare_amount < 100"
        )
        .select("trip_distance", "fare_amount", "payment_type")
        .limit(2000)
    )
