"""Data quality audits for the raw trip tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.audits import profile_columns, check_freshness
from tripline.operators.checks import ExpressionCheck, InRange, find_violations
from tripline.operators.joins import find_unmatched_rows
from tripline.operators.shaping import union_with_source_tag, value_spine
from tripline.sources.dataset import read_trips_by_service, read_table

TRIP_RULES = (
    ExpressionCheck("total_covers_fare", "yellow_trips", "total_amount >= fare_amount"),
    InRange("total_not_negative", "yellow_trips", "total_amount", low=0),
    InRange("fare_not_negative", "yellow_trips", "fare_amount", low=0),
    InRange("passengers_in_range", "yellow_trips", "passenger_count", low=0, high=10),
)


def reconcile_layers(trips_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and pickup locations per service that remain after staging and deduplication.

    All layers are computed in a single scan by aggregating by trip key, then location, then service.
    """
    trips = union_with_source_tag(trips_by_service, "service_type")
    is_staged = F.col("vendorid").isNotNull()
    rows_per_key = F.col("count")
    count_columns = ["raw_rows", "staged_rows", "fact_rows", "repeated_keys"]
    service_counts = (
        trips.groupBy("service_type", "vendorid", "pickup_datetime", "pulocationid")
        .count()
        .groupBy("service_type", "pulocationid")
        .agg(
            F.sum(rows_per_key).alias("raw_rows"),
            F.sum(F.when(is_staged, rows_per_key)).alias("staged_rows"),
            F.count_if(is_staged).alias("fact_rows"),
            F.count_if(is_staged & (rows_per_key > 1)).alias("repeated_keys"),
        )
        .unionByName(
            value_spine(trips.sparkSession, list(trips_by_service), "service_type"),
            True,
        )
        .groupBy("service_type")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.count("pulocationid").alias("raw_locations"),
            F.count(F.when(F.col("fact_rows") > 0, F.col("pulocationid"))).alias(
                "fact_locations"
            ),
        )
    )
    return service_counts.withColumns(
        {
            "equal_rowcount": F.col("staged_rows") == F.col("raw_rows"),
            "fewer_rows": F.col("fact_rows") < F.col("staged_rows"),
            "equal_cardinality": F.col("fact_locations") == F.col("raw_locations"),
        }
    )


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips whose amounts or passenger count violate any of the ``TRIP_RULES``."""
    trips = read_table(spark, data_dir, "yellow_trips").select(
        "file_month",
        "vendorid",
        "tpep_pickup_datetime",
        "pulocationid",
        "passenger_count",
        "fare_amount",
        "total_amount",
    )
    return find_violations(trips, TRIP_RULES)


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip location IDs missing from the zone lookup, with their first and last file month."""
    trips = union_with_source_tag(
        read_trips_by_service(spark, data_dir, "yellow", "green", "fhv"), "source_name"
    )
    location_columns = [
        F.col("pulocationid").alias("pickup"),
        F.col("dolocationid").alias("dropoff"),
    ]
    location_refs = trips.unpivot(
        ["source_name", "file_month"], location_columns, "location_role", "location_id"
    )
    return (
        find_unmatched_rows(
            location_refs,
            "location_id",
            read_table(spark, data_dir, "taxi_zones"),
            "locationid",
        )
        .groupBy("source_name", "location_role", "location_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("file_month").alias("first_month"),
            F.max("file_month").alias("last_month"),
        )
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the green trips table to identify empty, sparse and constant columns."""
    return profile_columns(read_table(spark, data_dir, "green_trips"))


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile green and yellow row counts between the raw tables and the fact table."""
    trips_by_service = read_trips_by_service(spark, data_dir, "green", "yellow")
    return reconcile_layers(
        {name.capitalize(): trips for name, trips in trips_by_service.items()}
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each trip source as of noon on the first three days of 2021."""
    check_times = [datetime(2021, 1, day, 12) for day in (1, 2, 3)]
    trips_by_service = read_trips_by_service(spark, data_dir, "green", "yellow", "fhv")
    freshness = {
        name: check_freshness(trips, "pickup_datetime", check_times)
        for name, trips in trips_by_service.items()
    }
    return union_with_source_tag(freshness, "source_name").select(
        "source_name",
        "checked_at",
        F.col("newest").alias("newest_pickup"),
        "age_hours",
        "status",
    )
