"""Top-N reports for routes, bases, zones, days and trips. Ties are broken by name or date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.numbers import money_sum
from tripline.functions.text import make_label
from tripline.functions.times import elapsed
from tripline.operators.joins import enrich
from tripline.operators.ranking import deduplicate, top_k, top_n_per_group
from tripline.operators.shaping import union_with_source_tag
from tripline.sources.dataset import read_trips_by_service, read_table

# Distances at or above this threshold are treated as meter errors.
MAX_PLAUSIBLE_MILES = 100


def with_zone_names(routes: DataFrame, zones: DataFrame, how: str) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``; an inner join drops unmatched locations."""
    for join_key, output_column in (
        ("pulocationid", "pickup_zone"),
        ("dolocationid", "dropoff_zone"),
    ):
        routes = enrich(
            routes, zones, join_key, "locationid", {output_column: "zone"}, how
        )
    return routes


def rank_days_by_longest_trip(
    trips: DataFrame, trip_length: Column, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pickup dates by maximum ``trip_length``, output as ``longest``."""
    trips_by_date = trips.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date")
    )
    daily_max = trips_by_date.agg(F.max(trip_length).alias("longest"))
    valid_days = daily_max.filter(
        F.col("pickup_date").isNotNull() & F.col("longest").isNotNull()
    )
    return top_k(valid_days, [F.desc("longest"), "pickup_date"], k)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent pickup/dropoff zone pairs for high-volume for-hire trips."""
    routes = (
        read_table(spark, data_dir, "fhv_trips")
        .filter(F.col("file_layout") == "fhvhv")
        .groupBy("pulocationid", "dolocationid")
        .count()
    )
    zone_pair = make_label(" / ", F.col("pickup_zone"), F.col("dropoff_zone")).alias(
        "pu_do_pair"
    )
    enriched = with_zone_names(
        routes, read_table(spark, data_dir, "taxi_zones"), "left"
    )
    pair_counts = enriched.groupBy(zone_pair).agg(F.sum("count").alias("trips"))
    return top_k(pair_counts, [F.desc("trips"), F.asc_nulls_last("pu_do_pair")], 5)


def busiest_dispatch_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bases by trip count, separately for standard and high-volume service."""
    trips = read_table(spark, data_dir, "fhv_trips")
    base_counts = trips.groupBy("file_layout", "dispatching_base_num").agg(
        F.count("*").alias("trips")
    )
    order_by = [F.desc("trips"), F.asc_nulls_last("dispatching_base_num")]
    top_bases = top_n_per_group(base_counts, ["file_layout"], order_by, 5)
    return top_bases.select("file_layout", "place", "dispatching_base_num", "trips")


def rarest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five zones with the fewest yellow pickups, excluding zones with none."""
    location_counts = (
        read_table(spark, data_dir, "yellow_trips").groupBy("pulocationid").count()
    )
    zones = read_table(spark, data_dir, "taxi_zones")
    enriched = enrich(
        location_counts, zones, "pulocationid", "locationid", {"zone": "zone"}, "inner"
    )
    zone_counts = enriched.groupBy("zone").agg(F.sum("count").alias("trip_count"))
    return top_k(zone_counts, ["trip_count", F.asc_nulls_last("zone")], 5)


def longest_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by their longest trip: for-hire in minutes, yellow in hours, green in miles."""
    fhv, yellow, green = read_trips_by_service(
        spark, data_dir, "fhv", "yellow", "green"
    ).values()
    timestamps = (F.col("pickup_datetime"), F.col("dropoff_datetime"))
    miles = F.col("trip_distance")
    rankings = {
        "fhvhv_minutes": rank_days_by_longest_trip(
            fhv.filter(F.col("file_layout") == "fhvhv"),
            elapsed(*timestamps, timedelta(minutes=1)),
        ),
        "yellow_hours": rank_days_by_longest_trip(
            yellow, elapsed(*timestamps, timedelta(hours=1))
        ),
        "green_miles": rank_days_by_longest_trip(
            green.filter(miles < MAX_PLAUSIBLE_MILES), miles
        ),
    }
    return union_with_source_tag(rankings, "measure").select(
        "measure", "place", "pickup_date", "longest"
    )


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by yellow trip revenue, with trip count and maximum distance."""
    daily_totals = (
        read_table(spark, data_dir, "yellow_trips")
        .filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.max("trip_distance").alias("max_distance"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    return top_k(daily_totals, [F.desc("revenue"), "pickup_date"], 10)


def best_tip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup zone, return the dropoff zone of the green trip with the largest tip."""
    routes = (
        read_table(spark, data_dir, "green_trips")
        .filter(F.col("tip_amount").isNotNull())
        .groupBy("pulocationid", "dolocationid")
        .agg(F.max("tip_amount").alias("max_tip"))
    )
    enriched = with_zone_names(
        routes, read_table(spark, data_dir, "taxi_zones"), "inner"
    )
    order_by = [F.desc("max_tip"), F.asc_nulls_last("dropoff_zone")]
    top_destinations = deduplicate(enriched, ["pickup_zone"], order_by)
    return top_destinations.select("pickup_zone", "dropoff_zone", "max_tip")


def top_trips_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three yellow trips by total per pickup location, earliest first on ties."""
    trips = read_table(spark, data_dir, "yellow_trips").filter(
        F.col("total_amount").isNotNull()
    )
    order_by = [F.desc("total_amount"), F.asc_nulls_last("tpep_pickup_datetime")]
    top_trips = top_n_per_group(trips, ["pulocationid"], order_by, 3, "ranking")
    return top_trips.select(
        "pulocationid", "ranking", "total_amount", "tpep_pickup_datetime"
    )
