"""Reports on taxi routes, flows between zones and pickup demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.flows import compute_stationary_distribution
from tripline.operators.joins import enrich, with_nearby_events
from tripline.operators.shaping import union_all, union_with_source_tag
from tripline.operators.summaries import approx_distinct_rollup
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_trips_by_service, read_table
from tripline.sources.tables import store

# Exclusive bound: a pickup matches a dropoff if they are at most ten whole minutes apart.
MATCH_TOLERANCE = timedelta(minutes=11)


def rank_zones_by_flow(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Compute departures, arrivals and the stationary probability of each zone.

    The intermediate route counts are written to ``path``.
    """
    nodes = zones.select(F.col("locationid").alias("node"))
    routes = trips.groupBy("pulocationid", "dolocationid").count()
    routes = routes.toDF("source", "target", "weight")
    for endpoint in ("source", "target"):
        routes = enrich(routes, nodes, endpoint, "node", {}, "left_semi")
    routes = store(routes, path)

    node_metrics = [
        compute_stationary_distribution(nodes, routes),
        routes.select(
            F.col("source").alias("node"), F.col("weight").alias("departing")
        ),
        routes.select(F.col("target").alias("node"), F.col("weight").alias("arriving")),
    ]
    return (
        union_all(node_metrics)
        .groupBy(F.col("node").alias("location_id"))
        .agg(
            F.zeroifnull(F.sum("departing")).alias("departures"),
            F.zeroifnull(F.sum("arriving")).alias("arrivals"),
            F.max("share").alias("long_run_share"),
        )
    )


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label yellow pickups and dropoffs as ``borough | zone``, dropping unmatched trips."""
    zone_labels = read_table(spark, data_dir, "taxi_zones").select(
        "locationid", F.concat_ws(" | ", "borough", "zone").alias("label")
    )
    trips = read_table(spark, data_dir, "yellow_trips")
    for join_key, output_column in (
        ("pulocationid", "pickup_place"),
        ("dolocationid", "dropoff_place"),
    ):
        trips = enrich(
            trips,
            zone_labels,
            join_key,
            "locationid",
            {output_column: "label"},
            "inner",
        )
    return trips.select(
        "tpep_pickup_datetime", "total_amount", "pickup_place", "dropoff_place"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by the stationary distribution of a random walk over yellow trip routes."""
    trips, zones = (
        read_table(spark, data_dir, name) for name in ("yellow_trips", "taxi_zones")
    )
    return rank_zones_by_flow(trips, zones, new_scratch_path(spark, "routes"))


def dropoff_pickup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each green dropoff, count yellow pickups at that location within ``MATCH_TOLERANCE``."""
    join_key = "dolocationid"
    time_column = "lpep_dropoff_datetime"
    dropoffs = read_table(spark, data_dir, "green_trips").select(
        "vendorid", join_key, time_column
    )
    pickups = read_table(spark, data_dir, "yellow_trips").select(
        F.col("pulocationid").alias(join_key),
        F.col("tpep_pickup_datetime").alias(time_column),
    )
    matched = with_nearby_events(
        dropoffs, pickups, join_key, time_column, MATCH_TOLERANCE
    )
    renamed = matched.withColumnsRenamed(
        {"nearby": "pickups", "nearest": "nearest_pickup"}
    )
    return renamed.select(*dropoffs.columns, "pickups", "nearest_pickup")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes for each service, per file month and overall."""
    trips = union_with_source_tag(
        read_trips_by_service(spark, data_dir, "yellow", "green", "fhv"), "source_name"
    )
    has_route = F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    route_hash = F.when(has_route, F.xxhash64("pulocationid", "dolocationid"))
    estimates = approx_distinct_rollup(trips, ["source_name"], "file_month", route_hash)
    return estimates.withColumnsRenamed({"items": "trips", "distinct_items": "routes"})
