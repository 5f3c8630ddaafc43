"""Ingest the trips of all services into one raw table and build the daily payment report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import in_range, month_start, timestamp_literal
from tripline.operators.checks import (
    AggregateCheck,
    InRange,
    NotNull,
    Unique,
    run_checks,
)
from tripline.operators.joins import enrich
from tripline.operators.ranking import deduplicate
from tripline.operators.shaping import select_and_cast, conform_to_schema, union_all
from tripline.schemas import NUMBER, PAYMENT_TYPES_SCHEMA, TEXT, TIME, LONG, layout
from tripline.session import run_concurrently, new_scratch_path
from tripline.sources import files
from tripline.sources.dataset import read_table, get_table_path
from tripline.sources.deliveries import delivery_id
from tripline.sources.monthly import find_months, month_range, scans_by_layout
from tripline.sources.tables import ParquetTable, store

CONFORMED_TRIPS_SCHEMA = layout(
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    fare_amount=NUMBER,
    payment_type=LONG,
    taxi_type=TEXT,
    extracted_at=TIME,
)

# Maps each conformed column to a regex matching its name in the source files.
SOURCE_COLUMN_PATTERNS = {
    "pickup_datetime": ".*pickup_datetime.*",
    "dropoff_datetime": ".*dropoff_datetime.*",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}

TRIP_DEDUP_KEY = (*SOURCE_COLUMN_PATTERNS, "fare_amount")

LOOKUP_CHECKS = (
    Unique("unique_payment_code", "payments", ("payment_type",)),
    NotNull("not_null_payment_code", "payments", "payment_type"),
    NotNull("not_null_payment_name", "payments", "description"),
)
STAGING_CHECKS = (
    AggregateCheck("staging_has_rows", "staging", "count(*) > 0"),
    NotNull("not_null_staged_pickup", "staging", "pickup_datetime"),
)
REPORT_CHECKS = (InRange("trip_count_not_negative", "report", "trip_count", low=0),)


@dataclass(frozen=True)
class SkippedFiles:
    """Skipped inputs: ``missing`` (service, month) pairs and ``unreadable`` file paths."""

    missing: list[tuple[str, str]]
    unreadable: list[str]


def raw_trip_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of conformed trips, partitioned by service and pickup month."""
    partition_columns = {
        "taxi_type": F.col("taxi_type"),
        "month": month_start(F.col("pickup_datetime")),
    }
    return ParquetTable(spark, path, CONFORMED_TRIPS_SCHEMA, partition_columns)


def read_trips_between(
    raw: ParquetTable, services: Iterable[str], start: date, end: date
) -> DataFrame:
    """Read the raw trips picked up in ``[start, end)``, pruning the partitions of other months."""
    month_filter = in_range(F.col("month").cast(TIME), start.replace(day=1), end)
    partition_filter = F.col("taxi_type").isin(*services) & month_filter
    return raw.read(partition_filter & in_range(F.col("pickup_datetime"), start, end))


def _append_conformed(
    table: ParquetTable, scans: Iterable[tuple[str, DataFrame]]
) -> None:
    now = timestamp_literal(datetime.now(UTC))
    frames = [
        conform_to_schema(
            scan, CONFORMED_TRIPS_SCHEMA, SOURCE_COLUMN_PATTERNS
        ).withColumns({"taxi_type": F.lit(service), "extracted_at": now})
        for service, scan in scans
    ]
    if frames:
        table.append(union_all(frames))


def ingest_conformed(
    spark: SparkSession,
    landing: str,
    target: str,
    services: Sequence[str],
    start: date,
    end: date,
) -> SkippedFiles:
    """Append the monthly Parquet files from the month of ``start`` to that of ``end``.

    This step does not deduplicate, so overlapping runs write duplicate rows. Missing and unreadable
    files are skipped and returned.
    """
    skipped, scans = SkippedFiles([], []), []
    for service in services:
        found, missing = find_months(spark, landing, service, month_range(start, end))
        service_scans, unreadable = scans_by_layout(
            spark, [file.entry.pattern for file in found]
        )
        scans += [(service, scan) for scan in service_scans]
        skipped.missing.extend((service, month) for month in missing)
        skipped.unreadable.extend(unreadable)
    _append_conformed(raw_trip_table(spark, target), scans)
    return skipped


def _ingest_new_files(raw: ParquetTable, services: Mapping[str, str]) -> None:
    """Append each service's files that have no ingestion marker yet, then write their markers."""
    spark = raw.spark
    marker_folder = f"{raw.path}/_ingested"
    ingested_ids = {entry.name for entry in files.list_folder(spark, marker_folder)}
    scans, markers = [], []
    for service, path in services.items():
        all_trips = spark.read.parquet(path)
        entries = {
            delivery_id(spark, replace(entry, name=f"{service} {entry.path}")): entry
            for entry in files.list_input_files(all_trips)
        }
        if new_ids := sorted(entries.keys() - ingested_ids):
            reader = spark.read.schema(all_trips.schema)
            scans.append(
                (
                    service,
                    reader.parquet(*(entries[file_id].pattern for file_id in new_ids)),
                )
            )
            markers += [f"{marker_folder}/{file_id}" for file_id in new_ids]
    _append_conformed(raw, scans)
    files.touch(spark, *markers)


def _deduplicate_trips_with_payment(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate on ``TRIP_DEDUP_KEY``, preferring green over yellow, and add ``payment_name``."""
    trips = deduplicate(
        raw, TRIP_DEDUP_KEY, ["taxi_type", F.asc_nulls_last("payment_type")]
    )
    enriched = enrich(
        trips, payments, "payment_type", "payment_type", {"payment_name": "description"}
    )
    return enriched.drop("extracted_at")


def _aggregate_daily_fares(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        F.col("pickup_datetime").cast("date").alias("trip_date"),
        "taxi_type",
        F.col("payment_name").alias("payment_type"),
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def build_daily_payments(
    services: Mapping[str, str],
    payments: DataFrame,
    folder: str,
    start: date,
    end: date,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Ingest, deduplicate and aggregate the trips picked up in ``[start, end)``.

    ``services`` maps each service to the path or glob of its Parquet files. All new or changed
    files are ingested, since trips can arrive months late. Rows are deduplicated on
    ``TRIP_DEDUP_KEY``, so re-ingesting a file does not change the report. A failed data quality
    check is logged, and with ``stop_on_failure`` it aborts the downstream steps.
    """
    spark = payments.sparkSession
    raw = raw_trip_table(spark, f"{folder}/raw_trips")

    def load_lookup() -> DataFrame:
        lookup = store(
            select_and_cast(payments, PAYMENT_TYPES_SCHEMA), f"{folder}/payment_types"
        )
        run_checks(LOOKUP_CHECKS, {"payments": lookup}, stop_on_failure)
        return lookup

    _, lookup = run_concurrently(
        spark, [partial(_ingest_new_files, raw, services), load_lookup]
    )

    trips = read_trips_between(raw, services, start, end)
    staging = store(
        _deduplicate_trips_with_payment(trips, lookup), f"{folder}/staged_trips"
    )
    run_checks(STAGING_CHECKS, {"staging": staging}, stop_on_failure)

    report = store(_aggregate_daily_fares(staging), f"{folder}/daily_payments")
    run_checks(REPORT_CHECKS, {"report": report}, stop_on_failure)
    return report


def daily_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated trips and fares for 2019 and 2020 by day, service and payment type."""
    return build_daily_payments(
        {
            service: get_table_path(data_dir, f"{service}_trips")
            for service in ("green", "yellow")
        },
        read_table(spark, data_dir, "payment_types"),
        new_scratch_path(spark, "daily-payments"),
        date(2019, 1, 1),
        date(2021, 1, 1),
        stop_on_failure=False,
    )
