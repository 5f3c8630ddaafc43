"""Audited ingestion of CSV uploads, with per-file error isolation and rollback."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.parsing import is_not_blank, parse_as
from tripline.functions.times import timestamp_literal
from tripline.operators.shaping import parse_columns, union_all
from tripline.schemas import (
    NUMBER,
    TEXT,
    TIME,
    LONG,
    YELLOW_TRIPS_SCHEMA,
    layout,
    get_column_types,
)
from tripline.session import new_scratch_path
from tripline.sources import files
from tripline.sources.dataset import read_table
from tripline.sources.deliveries import damaged_deliveries, delivery_ids, file_away
from tripline.sources.tables import ParquetTable, store
from tripline.sources.uploads import Uploads

log = logging.getLogger(__name__)

LOADED_FIELDS = layout(
    vendorid=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=NUMBER,
    total_amount=NUMBER,
)

AUDITED_TRIPS_SCHEMA = layout(
    **get_column_types(LOADED_FIELDS),
    source_file=TEXT,
    execution_run_id=TEXT,
    ingestion_run_id=TEXT,
    ingested_at=TIME,
)

LOADABLE_OUTCOMES = ("strict", "soft")
FAILED_OUTCOMES = ("rejected", "unreadable")


def _has_invalid_fields(first: str, second: str) -> Column:
    def is_invalid(name: str) -> Column:
        raw_value = F.col(name)
        return (
            is_not_blank(raw_value)
            & parse_as(raw_value, LOADED_FIELDS[name].dataType).isNull()
        )

    return is_invalid(first) | is_invalid(second)


def judge_files(uploads: Uploads, names: DataFrame) -> DataFrame:
    """Return the error counts and ``outcome`` of each ``source_file`` in ``names`` or ``uploads``.

    A file is ``empty`` if it has no data lines, ``rejected`` if any timestamp is malformed,
    ``soft`` if any vendor ID or passenger count is malformed, and otherwise ``strict``. Blank
    fields never count as errors.
    """
    error_flags = uploads.fields(YELLOW_TRIPS_SCHEMA.names[:4]).select(
        F.col("file_name").alias("source_file"),
        _has_invalid_fields("tpep_pickup_datetime", "tpep_dropoff_datetime").alias(
            "bad_time"
        ),
        _has_invalid_fields("vendorid", "passenger_count").alias("bad_integer"),
    )
    counts = (
        union_all([error_flags, names.select("source_file")])
        .groupBy("source_file")
        .agg(
            F.count("bad_time").alias("data_lines"),
            F.count_if("bad_time").alias("bad_time_lines"),
            F.count_if("bad_integer").alias("bad_integer_lines"),
        )
    )
    outcome = (
        F.when(F.col("data_lines") == 0, "empty")
        .when(F.col("bad_time_lines") > 0, "rejected")
        .when(F.col("bad_integer_lines") > 0, "soft")
        .otherwise("strict")
    )
    rows_loaded = F.when(
        F.col("outcome").isin(*LOADABLE_OUTCOMES), F.col("data_lines")
    ).otherwise(0)
    results = counts.select(
        "source_file", outcome.alias("outcome"), *counts.columns[1:]
    )
    return results.withColumn("rows_loaded", rows_loaded)


def lineage_table(
    spark: SparkSession, path: str, schema: StructType = AUDITED_TRIPS_SCHEMA
) -> ParquetTable:
    """Return the target table, partitioned by ``ingestion_run_id`` for cheap reruns and rollbacks."""
    return ParquetTable.by_column(spark, path, schema, "ingestion_run_id")


def _validate_deliveries(
    spark: SparkSession, landing: str, entries: Sequence[files.FileEntry], path: str
) -> DataFrame:
    """Write the validation result and ``ingestion_run_id`` of each delivery.

    Corrupt files are marked ``unreadable`` without being validated.
    """
    deliveries = delivery_ids(spark, entries).toDF("source_file", "ingestion_run_id")
    if unreadable := damaged_deliveries(spark, landing, entries):
        log.warning("cannot unpack in %s: %s", landing, ", ".join(sorted(unreadable)))
    readable = [entry for entry in entries if entry.name not in unreadable]
    results = judge_files(Uploads.from_folder(spark, landing, readable), deliveries)
    outcome = F.when(F.col("source_file").isin(unreadable), "unreadable")
    results = results.withColumn("outcome", outcome.otherwise(F.col("outcome")))
    return store(results.join(deliveries, "source_file"), path)


def _build_audited_rows(
    uploads: Uploads, results: DataFrame, execution_id: str
) -> DataFrame:
    fields = uploads.fields(YELLOW_TRIPS_SCHEMA.names).withColumnRenamed(
        "file_name", "source_file"
    )
    rows = parse_columns(fields.join(results, "source_file"), LOADED_FIELDS)
    return rows.withColumns(
        {
            "passenger_count": F.coalesce(
                "passenger_count", F.when(F.col("outcome") == "soft", 1)
            ),
            "execution_run_id": F.lit(execution_id),
            "ingested_at": timestamp_literal(datetime.now(UTC)),
        }
    ).to(AUDITED_TRIPS_SCHEMA)


def ingest_with_audit(
    spark: SparkSession,
    landing: str,
    target: str,
    audit: str,
    archive: str,
    errors: str,
) -> DataFrame:
    """Append the uploads in a landing folder to the ``lineage_table`` at ``target``.

    In a ``soft`` file (see ``judge_files``) an invalid vendor ID becomes null and an invalid or
    missing passenger count becomes 1. Rejected and unreadable files move to ``errors``, and the
    rest to ``archive``. The validation results are written to a subfolder of ``audit`` and returned.

    Each delivery has its own ``ingestion_run_id``. If a run fails before archiving a file, the
    next run overwrites that file's rows instead of duplicating them.
    """
    execution_id = uuid.uuid4().hex
    entries = [
        entry for entry in files.list_folder(spark, landing) if not entry.is_blank_file
    ]
    results = _validate_deliveries(
        spark, landing, entries, f"{audit}/execution_run_id={execution_id}"
    )
    failures = results.filter(F.col("outcome").isin(*FAILED_OUTCOMES)).select(
        "source_file"
    )
    failed_names = {row.source_file for row in failures.collect()}
    accepted = [entry for entry in entries if entry.name not in failed_names]

    rows = _build_audited_rows(
        Uploads.from_folder(spark, landing, accepted), results, execution_id
    )
    lineage_table(spark, target).replace_partitions(rows)
    file_away(spark, [entry for entry in entries if entry.name in failed_names], errors)
    file_away(spark, accepted, archive)
    return results


def roll_back_files(
    spark: SparkSession, target: str, run_id: str, file_names: Sequence[str] | DataFrame
) -> None:
    """Delete from a ``lineage_table`` the rows that one ingestion run loaded from the given files.

    ``file_names`` is a list or, for many files, a single-column DataFrame.
    """
    if not files.any_entry(spark, target):
        return
    column_types = get_column_types(spark.read.parquet(target).schema) | {
        "ingestion_run_id": TEXT
    }
    if not isinstance(file_names, DataFrame):
        file_names = spark.createDataFrame(
            pa.table({"name": pa.array(file_names, pa.string())})
        )
    table = lineage_table(spark, target, layout(**column_types))
    table.delete_keys(
        file_names.toDF("source_file"), F.col("ingestion_run_id") == run_id
    )


def file_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload and write its outcome and error counts."""
    uploads = Uploads.from_line_table(read_table(spark, data_dir, "landing_lines"))
    names = uploads.headers.withColumnRenamed("file_name", "source_file")
    return store(judge_files(uploads, names), new_scratch_path(spark, "ingest-audit"))
