"""Trip table maintenance: reprocessing time ranges, and partitioning and clustering for queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import in_range
from tripline.schemas import DROPOFF_TIME_COLUMNS
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import ParquetTable


def replace_time_range(
    batch: DataFrame, path: str, time: str, start: datetime, end: datetime
) -> None:
    """Replace the table's rows in ``[start, end)`` with the batch's rows in that range.

    The table is partitioned by the month of ``time`` and need not exist yet. Only the partitions in
    the range are read and rewritten. Columns missing from the batch are kept, and are null for the
    inserted rows.
    """
    table = ParquetTable.by_time(batch.sparkSession, path, batch.schema, time)
    table = table.with_columns_of(batch)
    time_filter = in_range(F.col(time), start, end)
    partition_filter = F.col("month").between(start.date().replace(day=1), end.date())
    table.delete(partition_filter & time_filter, then_insert=batch.filter(time_filter))


def cluster_by_dropoff_day(
    trips: DataFrame, path: str, service: str = "yellow"
) -> ParquetTable:
    """Write trips partitioned by dropoff date and sorted by vendor, for data skipping on both."""
    partition_exprs = {
        "dropoff_date": F.col(DROPOFF_TIME_COLUMNS[service]).cast("date")
    }
    table = ParquetTable(
        trips.sparkSession, path, trips.schema, partition_exprs, sort_by=["vendorid"]
    )
    table.replace(trips)
    return table


def summarize_vendor_activity(
    table: ParquetTable, first_day: date, last_day: date
) -> DataFrame:
    """Count trips, distinct pickup locations and zero-fare trips per vendor.

    Covers dropoff dates from ``first_day`` to ``last_day``, inclusive.
    """
    dropoff_dates = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    return (
        table.read_partitions(dropoff_dates)
        .groupBy("vendorid")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("pulocationid").alias("pickup_locations"),
            F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
        )
    )


def partition_and_cluster_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by dropoff date and summarize vendor activity for 1-15 March 2020."""
    trips_df = read_table(spark, data_dir, "yellow_trips")
    table = cluster_by_dropoff_day(trips_df, new_scratch_path(spark, "yellow-by-day"))
    return summarize_vendor_activity(table, date(2020, 3, 1), date(2020, 3, 15))
