"""Build anomaly tables, reports and curated trips from landed yellow-trip Parquet files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.joins import enrich, join_null_safe
from tripline.operators.shaping import explode_matching_conditions, union_all
from tripline.schemas import (
    TEXT,
    YELLOW_TRIPS_SCHEMA,
    ZONES_SCHEMA,
    layout,
    get_column_types,
)
from tripline.session import materialize, run_concurrently, new_scratch_path
from tripline.sources import files
from tripline.sources.dataset import read_table
from tripline.sources.deliveries import delivery_ids, delivery_name, file_away
from tripline.sources.tables import ParquetTable, store, store_all, write_split_tables
from tripline.sources.text_files import read_csv

# Maps each anomaly table name to its filter condition. A trip may match several conditions.
ANOMALY_CONDITIONS = {
    "suspicious_trips": "fare_amount < 3",
    "short_trips": "trip_distance < 0.5",
    "long_trips": "trip_distance > 40",
    "invalid_gps": "pulocationid IS NULL OR pulocationid = 0",
}

CURATED_FILTER = "trip_distance > 0 AND fare_amount > 3 AND pu_borough IS NOT NULL"


def with_pickup_zone(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Select the yellow-trip columns and add the pickup borough, zone and service zone if known."""
    column_mapping = {
        "pu_borough": "borough",
        "pu_zone": "zone",
        "pu_service_zone": "service_zone",
    }
    return enrich(
        trips_df.to(YELLOW_TRIPS_SCHEMA),
        zones_df,
        "pulocationid",
        "locationid",
        column_mapping,
    )


def write_anomaly_tables(zoned: DataFrame, folder: str) -> DataFrame:
    """Overwrite every ``anomaly=<name>`` table in a single scan and return their union."""
    conditions = {
        name: F.expr(condition) for name, condition in ANOMALY_CONDITIONS.items()
    }
    return write_split_tables(
        explode_matching_conditions(zoned, conditions, "anomaly"),
        folder,
        "anomaly",
        ANOMALY_CONDITIONS,
    )


def write_trip_reports(zoned: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the reports of trips per borough, average fare per borough and trips by hour."""
    borough_hour_df = materialize(
        zoned.groupBy(
            "pu_borough", F.hour("tpep_pickup_datetime").alias("pickup_hour")
        ).agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.count("fare_amount").alias("fares"),
        )
    )
    trip_count = F.sum("trips").alias("trips")
    avg_fare = F.try_divide(F.sum("fare_sum"), F.sum("fares")).alias("avg_fare")
    reports = {
        "trips_per_borough": borough_hour_df.groupBy("pu_borough").agg(trip_count),
        "avg_fare_per_borough": borough_hour_df.groupBy("pu_borough").agg(avg_fare),
        "trips_by_hour": borough_hour_df.groupBy("pickup_hour").agg(trip_count),
    }
    return store_all(reports, folder)


def build_curated_trips(
    spark: SparkSession, landing: str, zones_csv: str, folder: str, archive: str
) -> DataFrame:
    """Load landed files into the raw table, rebuild downstream tables, and archive the files.

    Files are archived only after every write has succeeded. The raw table is partitioned by
    delivery, so retrying a failed run does not load a delivery twice. Returns the curated trips.
    """
    raw_schema = layout(
        **get_column_types(YELLOW_TRIPS_SCHEMA), source_file=TEXT, delivery_id=TEXT
    )
    raw_table = ParquetTable.by_column(
        spark, f"{folder}/raw_trips", raw_schema, "delivery_id"
    )
    entries = [
        entry for entry in files.list_folder(spark, landing) if not entry.is_blank_file
    ]
    if entries:
        landed_df = spark.read.schema(YELLOW_TRIPS_SCHEMA).parquet(
            *(entry.pattern for entry in entries)
        )
        with_source_df = landed_df.withColumn(
            "source_file", delivery_name(spark, landing)
        )
        deliveries_df = delivery_ids(spark, entries)
        raw_table.replace_partitions(with_source_df.join(deliveries_df, "source_file"))

    zones_df = store(read_csv(spark, zones_csv, ZONES_SCHEMA), f"{folder}/zones")
    enriched_df = store(
        with_pickup_zone(raw_table.read(), zones_df), f"{folder}/trips_with_zones"
    )
    curated_df, *_ = run_concurrently(
        spark,
        [
            partial(
                store, enriched_df.filter(CURATED_FILTER), f"{folder}/curated_trips"
            ),
            partial(write_anomaly_tables, enriched_df, f"{folder}/anomalies"),
            partial(write_trip_reports, enriched_df, folder),
        ],
    )
    file_away(spark, entries, archive)
    return curated_df


def _read_yellow_trips_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df, zones_df = (
        read_table(spark, data_dir, name) for name in ("yellow_trips", "taxi_zones")
    )
    return with_pickup_zone(trips_df, zones_df)


def trip_anomaly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow trips with a very low fare, an extreme distance or no pickup location."""
    folder = new_scratch_path(spark, "anomalies")
    return write_anomaly_tables(_read_yellow_trips_with_zone(spark, data_dir), folder)


def borough_and_hour_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow trip counts and average fare by pickup borough, and trip counts by hour."""
    folder = new_scratch_path(spark, "trip-reports")
    reports = write_trip_reports(_read_yellow_trips_with_zone(spark, data_dir), folder)
    borough_report_df = join_null_safe(
        reports["trips_per_borough"], reports["avg_fare_per_borough"], ["pu_borough"]
    )
    return union_all(
        [
            borough_report_df.withColumn("report", F.lit("borough")),
            reports["trips_by_hour"].withColumn("report", F.lit("hour")),
        ]
    ).select("report", "pu_borough", "pickup_hour", "trips", "avg_fare")
