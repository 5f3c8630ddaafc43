"""Hourly, daily and monthly revenue reports on the raw green and yellow trips."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.numbers import money_sum, safe_subtract
from tripline.functions.times import (
    hour_start,
    in_range,
    month_start,
    timestamp_literal,
)
from tripline.operators.joins import enrich, side_by_side
from tripline.operators.shaping import date_spine, enforce_schema, union_with_source_tag
from tripline.operators.user_code import CombineFunction, reduce_by_key
from tripline.schemas import NUMBER, TIME, LONG, layout
from tripline.session import run_concurrently, new_scratch_path
from tripline.sources.dataset import (
    read_trips_by_service,
    read_table,
    get_table_path,
    standardize_time_columns,
)
from tripline.sources.tables import store

HOURLY_REPORTS_START = date(2020, 1, 1)
HOURLY_KEY = ("pickup_hour", "location_id")
HOURLY_REVENUE_SCHEMA = layout(
    pickup_hour=TIME, location_id=LONG, revenue=NUMBER, trips=LONG
)

# Maps each report column to the source column it sums.
LOCATION_REVENUE_COLUMNS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}

GREEN_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def write_location_revenue(
    spark: SparkSession, green: str, yellow: str, output: str, as_table: bool = False
) -> DataFrame:
    """Write monthly revenue per pickup location, given two Parquet paths or glob patterns.

    ``output`` is the directory to write a single file to, or a table name if ``as_table`` is set.
    The report has one row per location, month and service, so it does not grow with trip volume.
    """
    input_paths = {"green": green, "yellow": yellow}
    trips = union_with_source_tag(
        {
            name: standardize_time_columns(spark.read.parquet(path), name)
            for name, path in input_paths.items()
        },
        "service_type",
    )
    report = trips.groupBy(
        F.col("pulocationid").alias("revenue_zone"),
        month_start(F.col("pickup_datetime")).cast(TIME).alias("revenue_month"),
        "service_type",
    ).agg(
        *(
            F.sum(source_column).alias(name)
            for name, source_column in LOCATION_REVENUE_COLUMNS.items()
        ),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )
    if not as_table:
        return store(report, output, file_count=1)
    report.write.saveAsTable(output, format="parquet", mode="overwrite")
    return spark.table(output)


def _select_hourly_amounts(trips: DataFrame, service: str, since: date) -> DataFrame:
    pickup_time = F.col("pickup_datetime")
    return (
        standardize_time_columns(trips, service)
        .where(pickup_time >= timestamp_literal(since))
        .select(
            hour_start(pickup_time).alias("pickup_hour"),
            F.col("pulocationid").alias("location_id"),
            "total_amount",
        )
    )


def compare_hourly_revenue(
    green: DataFrame,
    yellow: DataFrame,
    zones: DataFrame,
    folder: str,
    since: date = HOURLY_REPORTS_START,
    file_count: int = 20,
) -> DataFrame:
    """Write revenue per hour and location for each service, then join the results.

    The joined table is written to ``side_by_side``. A copy enriched with zone attributes, which
    drops unmatched locations, is written to ``with_zones`` and returned.
    """

    def write_service_revenue(service: str, trips: DataFrame) -> DataFrame:
        aggregations = F.sum("total_amount").alias("amount"), F.count("*").alias(
            "number_records"
        )
        totals = (
            _select_hourly_amounts(trips, service, since)
            .groupBy(*HOURLY_KEY)
            .agg(*aggregations)
        )
        return store(totals, f"{folder}/{service}", file_count)

    trips_by_service = {"green": green, "yellow": yellow}
    write_tasks = [
        partial(write_service_revenue, service, trips)
        for service, trips in trips_by_service.items()
    ]
    revenue_by_service = dict(
        zip(trips_by_service, run_concurrently(green.sparkSession, write_tasks))
    )
    joined = store(
        side_by_side(revenue_by_service, HOURLY_KEY), f"{folder}/side_by_side"
    )
    zone_columns = {name: name for name in ("borough", "zone", "service_zone")}
    enriched = enrich(joined, zones, "location_id", "locationid", zone_columns, "inner")
    return store(enriched, f"{folder}/with_zones")


def add_skipping_nulls(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Combine two DataFrames by element-wise sum, returning null only where both are null."""
    return (left.fillna(0) + right.fillna(0)).mask(left.isna() & right.isna())


def reduce_hourly_revenue(
    green: DataFrame,
    path: str,
    combine: CombineFunction,
    since: date = HOURLY_REPORTS_START,
) -> DataFrame:
    """Reduce ``revenue`` and ``trips`` by hour and location using the ``combine`` function."""
    trip_revenue = _select_hourly_amounts(green, "green", since).withColumnRenamed(
        "total_amount", "revenue"
    )
    reduced = reduce_by_key(
        trip_revenue.withColumn("trips", F.lit(1).cast(LONG)), HOURLY_KEY, combine
    )
    return store(enforce_schema(reduced, HOURLY_REVENUE_SCHEMA), path)


def aggregate_daily_volumes(
    trips_by_service: Mapping[str, DataFrame], start: date, end: date
) -> DataFrame:
    """Aggregate trip counts and revenue per service for every day in ``[start, end)``."""
    trips = union_with_source_tag(trips_by_service, "service").where(
        in_range(F.col("pickup_datetime"), start, end)
    )
    calendar = date_spine(trips.sparkSession, start, end, "trip_date")
    daily_totals = (
        trips.withColumn("trip_date", F.col("pickup_datetime").cast("date"))
        .unionByName(
            calendar.withColumn("service", F.explode(F.lit(list(trips_by_service)))),
            True,
        )
        .groupBy("service", "trip_date")
        .agg(
            F.count("pickup_datetime").alias("trips"),
            F.zeroifnull(money_sum("total_amount")).alias("revenue"),
        )
    )
    # Window partitions stay small: each has only one row per calendar day.
    cumulative_window = Window.partitionBy("service").orderBy("trip_date")
    return daily_totals.withColumns(
        {
            "revenue_per_trip": F.try_divide(F.col("revenue").cast("double"), "trips"),
            "running_trips": F.sum("trips").over(cumulative_window),
            "running_revenue": F.sum("revenue").over(cumulative_window),
        }
    )


def monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by pickup location, month and service, including invalid and duplicate trips."""
    green_path, yellow_path = (
        get_table_path(data_dir, f"{name}_trips") for name in ("green", "yellow")
    )
    return write_location_revenue(
        spark, green_path, yellow_path, new_scratch_path(spark, "location-revenue")
    )


def hourly_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare green and yellow revenue by hour and pickup zone from 2020 onward."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("green_trips", "yellow_trips", "taxi_zones")
    )
    return compare_hourly_revenue(*tables, new_scratch_path(spark, "hourly-revenue"))


def hourly_revenue_custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green revenue by hour and location using a custom Python combine function."""
    green = read_table(spark, data_dir, "green_trips")
    return reduce_hourly_revenue(
        green, new_scratch_path(spark, "hourly-revenue"), add_skipping_nulls
    )


def daily_volume_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips and revenue over a date spine so that days with no trips are included."""
    trips_by_service = read_trips_by_service(spark, data_dir, "green", "yellow")
    return aggregate_daily_volumes(trips_by_service, date(2019, 1, 1), date(2021, 1, 1))


def monthly_charges_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green trip charges by month, returning one row per month and charge type.

    The aggregation runs first so that only the monthly totals need to be unpivoted.
    """
    aggregations = [
        F.struct(
            F.count(charge).alias("filled"), money_sum(charge).alias("amount")
        ).alias(charge)
        for charge in GREEN_CHARGE_COLUMNS
    ]
    return (
        read_table(spark, data_dir, "green_trips")
        .groupBy(month_start(F.col("lpep_pickup_datetime")).alias("pickup_month"))
        .agg(*aggregations)
        .unpivot("pickup_month", list(GREEN_CHARGE_COLUMNS), "charge", "totals")
        .select("pickup_month", "charge", "totals.*")
    )


def monthly_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yellow revenue into fares, tips and other charges by month and payment type.

    ``tip_rate`` is tips divided by fares, or null when the fares sum to zero.
    """
    month = month_start(F.col("tpep_pickup_datetime")).alias("pickup_month")
    fares = money_sum("fare_amount")
    tips = money_sum("tip_amount")
    other_charges = safe_subtract(money_sum("total_amount"), fares, tips)
    return (
        read_table(spark, data_dir, "yellow_trips")
        .groupBy(month, "payment_type")
        .agg(
            fares.alias("fares"),
            tips.alias("tips"),
            other_charges.alias("other_charges"),
            F.try_divide(tips.cast("double"), fares.cast("double")).alias("tip_rate"),
        )
    )
