"""Convert monthly CSV files to typed Parquet, partitioned by year and month."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import METERED_TRIP_SCHEMAS, TEXT, layout, get_column_types
from tripline.sources import files
from tripline.sources.monthly import MONTH_PATTERN, month_in_name
from tripline.sources.tables import ParquetTable
from tripline.sources.uploads import Uploads

log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class ConversionResult:
    """Months ``converted``, months ``skipped`` as already complete, and ``refused`` file names."""

    converted: list[str]
    skipped: list[str]
    refused: list[str]


def converted_table(
    spark: SparkSession, target: str, service: str = "yellow"
) -> ParquetTable:
    """Return the converted trip table, partitioned by file month as ``year=yyyy/month=MM``."""
    schema = layout(file_month=TEXT, **get_column_types(METERED_TRIP_SCHEMAS[service]))
    partition_exprs = {
        "year": F.substring("file_month", 1, 4),
        "month": F.substring("file_month", 6, 2),
    }
    return ParquetTable(spark, target, schema, partition_exprs, rebalance=False)


def _repartition_for_output_files(
    df: DataFrame, months: list[str], files_per_month: int
) -> DataFrame:
    """Split each month evenly into ``files_per_month`` partitions, one per output file.

    Rows are assigned round-robin by scan position, which is deterministic across task retries.
    """
    partition_offset = (
        F.array_position(F.lit(months), F.col("file_month")) - 1
    ) * files_per_month
    partition_id = partition_offset + F.monotonically_increasing_id() % files_per_month
    assigned_df = df.withColumn("_task", partition_id.cast("int"))
    return assigned_df.repartitionById(len(months) * files_per_month, "_task").drop(
        "_task"
    )


def convert_months(
    spark: SparkSession,
    landing: str,
    target: str,
    service: str = "yellow",
    last: date | None = None,
    files_per_month: int = 4,
) -> ConversionResult:
    """Convert the CSV files in ``landing`` to Parquet, up to and including the month of ``last``.

    Each file's month is parsed from its name. A completion marker is written once a month's
    partition is complete; later runs skip marked months and reprocess all others from scratch.
    Files with no month in their name or no data lines are rejected.
    """

    def get_marker_path(month: str) -> str:
        return f"{target}/year={month[:4]}/month={month[5:]}/{_FINISHED}"

    month_by_entry = {
        entry: month_in_name(entry.name) for entry in files.list_folder(spark, landing)
    }
    requested_months = {
        m
        for m in month_by_entry.values()
        if m and (last is None or m <= f"{last:%Y-%m}")
    }
    completed_months = {
        month
        for month in requested_months
        if files.exists(spark, get_marker_path(month))
    }
    pending_months = sorted(requested_months - completed_months)
    pending_entries = [
        entry for entry, month in month_by_entry.items() if month in pending_months
    ]

    loaded_files = set()
    if pending_entries:
        trips_df = Uploads.from_folder(spark, landing, pending_entries).typed(
            METERED_TRIP_SCHEMAS[service]
        )
        trips_df = trips_df.withColumn(
            "file_month", F.regexp_extract("file_name", MONTH_PATTERN, 0)
        )
        observation = Observation()
        trips_df = _repartition_for_output_files(
            trips_df, pending_months, files_per_month
        )
        trips_df = trips_df.observe(
            observation, F.collect_set("file_name").alias("names")
        ).drop("file_name")
        converted_table(spark, target, service).replace_partitions(trips_df)
        loaded_files = set(observation.get["names"])

    converted_months = sorted(
        {
            month_by_entry[entry]
            for entry in pending_entries
            if entry.name in loaded_files
        }
    )
    for month in converted_months:
        files.touch(spark, get_marker_path(month))
    rejected_files = [
        entry.name for entry, month in month_by_entry.items() if month is None
    ]
    rejected_files += [
        entry.name for entry in pending_entries if entry.name not in loaded_files
    ]
    if rejected_files:
        log.warning(
            "refused files without a month or without data: %s",
            ", ".join(rejected_files),
        )
    return ConversionResult(converted_months, sorted(completed_months), rejected_files)
