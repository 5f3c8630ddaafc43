"""Insert-only merges of monthly files, keyed on a row fingerprint because trips have no ID.

A row is inserted unless its fingerprint is already stored or appears in an earlier file of the same
run. Loads are therefore idempotent, and an interrupted backfill can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripline.functions.keys import row_fingerprint
from tripline.functions.numbers import money_sum
from tripline.functions.times import month_start
from tripline.operators.merges import unseen_rows
from tripline.operators.shaping import union_all, value_spine
from tripline.schemas import (
    DROPOFF_TIME_COLUMNS,
    METERED_TRIP_SCHEMAS,
    NUMBER,
    PICKUP_TIME_COLUMNS,
    TEXT,
    layout,
    get_column_types,
)
from tripline.session import run_concurrently
from tripline.sources import files
from tripline.sources.deliveries import delivery_id
from tripline.sources.monthly import (
    MonthlyFile,
    Scan,
    external_table,
    find_months,
    month_of_file,
    month_range,
    read_months,
    scan_files,
)
from tripline.sources.tables import ParquetTable

ROW_ID = "unique_row_id"

# The day-partitioned table stores codes as strings and amounts as decimals.
_CODE_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
_EXACT_DECIMAL = DecimalType(38, 9)


def _trip_key_columns(service: str) -> list[str]:
    return [
        "vendorid",
        PICKUP_TIME_COLUMNS[service],
        DROPOFF_TIME_COLUMNS[service],
        "pulocationid",
        "dolocationid",
    ]


def _merge_files(
    table: ParquetTable,
    landing: str,
    service: str,
    monthly_files: Sequence[MonthlyFile],
    key_columns: Sequence[str],
    scan: Scan = scan_files,
) -> None:
    """Insert the rows of ``monthly_files`` whose fingerprint over ``key_columns`` is new.

    A marker is written for each merged file, so a restart skips the file unless it has changed.
    Markers are only an optimization: merging an unmarked file again inserts no duplicates.
    """
    spark = table.spark
    schema = METERED_TRIP_SCHEMAS[service]
    marker_dir = f"{table.path}/_merged"
    merged_ids = {entry.name for entry in files.list_folder(spark, marker_dir)}
    delivery_id_by_file = {
        file: delivery_id(spark, file.entry) for file in monthly_files
    }
    pending_files = [
        file for file in monthly_files if delivery_id_by_file[file] not in merged_ids
    ]
    if not pending_files:
        return
    source_df = read_months(spark, landing, pending_files, schema, scan)
    source_df = source_df.select(
        row_fingerprint(schema, key_columns).alias(ROW_ID), "*"
    )

    # A fingerprint starts with the row's first non-null timestamp, so an existing duplicate is
    # either in that timestamp's partition or among the rows with a null pickup time.
    pickup_column = PICKUP_TIME_COLUMNS[service]
    candidate_times = F.array(
        F.coalesce(pickup_column, DROPOFF_TIME_COLUMNS[service]), F.lit(None)
    )
    existing_df = table.read_around(
        source_df.select(F.explode(candidate_times).alias(pickup_column))
    )

    month_number = F.replace(month_of_file("filename"), F.lit("-")).cast("int")
    with unseen_rows(source_df, existing_df, ROW_ID, month_number) as new_rows_df:
        table.append(new_rows_df)
    files.touch(
        spark, *(f"{marker_dir}/{delivery_id_by_file[file]}" for file in pending_files)
    )


def trip_table(spark: SparkSession, folder: str, service: str) -> ParquetTable:
    """Return a service's merged trips with fingerprint and file name, partitioned by pickup month.

    Nearly all rows of a file fall into one partition, so they are written without a shuffle.
    """
    schema = layout(
        unique_row_id=TEXT,
        filename=TEXT,
        **get_column_types(METERED_TRIP_SCHEMAS[service]),
    )
    partition_exprs = {"month": month_start(F.col(PICKUP_TIME_COLUMNS[service]))}
    return ParquetTable(
        spark, f"{folder}/{service}_trips", schema, partition_exprs, rebalance=False
    )


def _reconcile_monthly_counts(
    source_df: DataFrame, stored_df: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return the source row count, stored row count and stored total amount per file month."""
    file_stats_df = union_all(
        [
            source_df.groupBy("filename").agg(F.count("*").alias("read")),
            stored_df.groupBy("filename").agg(
                F.count("*").alias("stored"), money_sum("total_amount").alias("amount")
            ),
        ]
    ).withColumn("file_month", month_of_file("filename"))
    return (
        union_all(
            [value_spine(source_df.sparkSession, months, "file_month"), file_stats_df]
        )
        .groupBy("file_month")
        .agg(
            F.zeroifnull(F.sum("read")).alias("rows_read"),
            F.zeroifnull(F.sum("stored")).alias("rows_stored"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(F.col("file_month").isin(*months))
    )


def backfill_months(
    spark: SparkSession,
    landing: str,
    folder: str,
    services: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Merge a range of months into each service's ``trip_table``, skipping missing files.

    The fingerprint covers vendor, both timestamps, both locations, fare and distance, so a
    corrected fare is inserted as a new row. All months of a service are merged in one job. Returns
    the rows read, rows stored and stored total amount per service and month.
    """
    months = month_range(first, last)

    def backfill_service(service: str) -> DataFrame:
        monthly_files, _ = find_months(spark, landing, service, months)
        table = trip_table(spark, folder, service)
        key_columns = [*_trip_key_columns(service), "fare_amount", "trip_distance"]
        _merge_files(table, landing, service, monthly_files, key_columns)
        source_df = read_months(
            spark, landing, monthly_files, METERED_TRIP_SCHEMAS[service]
        )
        reconciliation_df = _reconcile_monthly_counts(
            source_df, table.read_around(source_df), months
        )
        return reconciliation_df.select(F.lit(service).alias("service"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(backfill_service, service) for service in services]
        )
    )


def merge_month(
    spark: SparkSession, landing: str, folder: str, service: str, year: int, month: int
) -> DataFrame:
    """Idempotently merge one monthly file into its service's ``trip_table``.

    The file is ``<service>_tripdata_<yyyy-MM>`` in ``landing``, as Parquet or CSV with a header.
    """
    first_day = date(year, month, 1)
    return backfill_months(spark, landing, folder, [service], first_day, first_day)


def daily_trip_table(spark: SparkSession, folder: str, service: str) -> ParquetTable:
    """Return a service's merged trips with warehouse types, partitioned by ``pickup_date``."""
    column_types = get_column_types(METERED_TRIP_SCHEMAS[service])
    column_types |= {
        name: _EXACT_DECIMAL
        for name, data_type in column_types.items()
        if data_type == NUMBER
    }
    column_types |= dict.fromkeys(_CODE_COLUMNS, TEXT)
    return ParquetTable(
        spark,
        f"{folder}/{service}_trips_by_day",
        layout(unique_row_id=TEXT, filename=TEXT, **column_types),
        {"pickup_date": F.col(PICKUP_TIME_COLUMNS[service]).cast("date")},
    )


def merge_external_months(
    spark: SparkSession,
    landing: str,
    folder: str,
    service: str,
    year: int,
    month: int,
    through: date | None = None,
) -> None:
    """Register a month's file as an external table and merge it into the ``daily_trip_table``.

    ``through`` extends the run to later months. The fingerprint excludes fare and distance, so
    later corrections to a stored trip are ignored.
    """
    first_day = date(year, month, 1)
    monthly_files, _ = find_months(
        spark, landing, service, month_range(first_day, through or first_day)
    )
    scan_external_table = partial(external_table, prefix=f"{service}_trips_external")
    table = daily_trip_table(spark, folder, service)
    _merge_files(
        table,
        landing,
        service,
        monthly_files,
        _trip_key_columns(service),
        scan_external_table,
    )
