"""Zone and vendor dimensions, and the SCD Type 2 zone history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import map_codes
from tripline.operators.checks import NotNull, Unique, run_checks
from tripline.operators.history import (
    enrich_as_of,
    split_latest_snapshot,
    apply_scd2_by_columns,
)
from tripline.operators.shaping import select_and_cast, union_all
from tripline.plans.warehouse.staging import stage_trips
from tripline.schemas import TEXT, TIME, LONG, ZONES_SCHEMA, layout
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_trips_by_service, read_table
from tripline.sources.tables import HistoryTable, store

# Taximeter vendor names, keyed by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

VENDOR_CHECKS = (
    Unique("unique_vendor", "vendors", ("vendor_id",)),
    NotNull("not_null_vendor", "vendors", "vendor_id"),
)

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ZONE_HISTORY_SCHEMA = layout(
    location_id=LONG,
    valid_from=TIME,
    valid_to=TIME,
    borough=TEXT,
    zone=TEXT,
    service_zone=TEXT,
)


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Cast the raw zone lookup to ``ZONES_SCHEMA`` and rename its key to ``location_id``."""
    return select_and_cast(zone_lookup, ZONES_SCHEMA).withColumnRenamed(
        "locationid", "location_id"
    )


def build_vendor_dimension(trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in staged or fact trips. Unmapped IDs get a null name."""
    vendors = trips.select("vendor_id").distinct()
    return vendors.withColumn(
        "vendor_name", map_codes(F.col("vendor_id"), VENDOR_NAMES)
    )


def update_zone_history(extracts: DataFrame, path: str) -> DataFrame:
    """Apply timestamped zone extracts to the SCD Type 2 table and return the full history."""
    history = HistoryTable(
        extracts.sparkSession, path, ZONE_HISTORY_SCHEMA, ["location_id"]
    )
    current_versions = history.open_versions()
    zones = extracts.withColumnRenamed("locationid", "location_id")
    history.update(
        apply_scd2_by_columns(
            current_versions, zones, history.keys, "extracted_at", ZONE_ATTRIBUTES
        )
    )
    return history.read()


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and validate the vendor dimension for green and yellow trips."""
    trips_by_service = read_trips_by_service(spark, data_dir, "green", "yellow")
    trips = union_all(
        stage_trips(raw, service) for service, raw in trips_by_service.items()
    )
    vendors = store(build_vendor_dimension(trips), new_scratch_path(spark, "vendors"))
    run_checks(VENDOR_CHECKS, {"vendors": vendors})
    return vendors


def zone_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the zone history from earlier extracts, then apply the latest extract."""
    path = new_scratch_path(spark, "zone-history")
    earlier_extracts, latest_extract = split_latest_snapshot(
        read_table(spark, data_dir, "zone_extracts"), "extracted_at"
    )
    update_zone_history(earlier_extracts, path)
    return update_zone_history(latest_extract, path)


def trips_with_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each yellow trip with the borough and zone as of its pickup and dropoff times."""
    extracts = read_table(spark, data_dir, "zone_extracts")
    history = update_zone_history(extracts, new_scratch_path(spark, "zone-history"))
    location_columns = {"pickup": "pulocationid", "dropoff": "dolocationid"}
    time_columns = {
        trip_end: f"tpep_{trip_end}_datetime" for trip_end in location_columns
    }
    trips = read_table(spark, data_dir, "yellow_trips").select(
        "vendorid", *time_columns.values(), *location_columns.values(), "total_amount"
    )
    for trip_end, location_column in location_columns.items():
        column_mapping = {
            f"{trip_end}_{name}": name for name in ("valid_from", "borough", "zone")
        }
        trips = enrich_as_of(
            trips,
            history,
            location_column,
            "location_id",
            time_columns[trip_end],
            column_mapping,
        )
    return trips
