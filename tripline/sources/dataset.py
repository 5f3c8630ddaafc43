"""Read raw tables from a data directory with one ``<table>.parquet`` file or directory each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripline.schemas import (
    DROPOFF_TIME_COLUMNS,
    PICKUP_TIME_COLUMNS,
    RAW_TABLE_SCHEMAS,
)
from tripline.sources import files


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(RAW_TABLE_SCHEMAS[table])
        if table in RAW_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, table))


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL over the tables in a data directory. Use ``:name`` for named parameters."""
    for entry in files.list_folder(spark, data_dir):
        table, _, suffix = entry.name.partition(".")
        if suffix == "parquet" and table.lower() in sql.lower():
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return spark.sql(sql, args=dict(parameters or {}))


def standardize_time_columns(trips: DataFrame, service: str) -> DataFrame:
    """Rename a service's timestamp columns to ``pickup_datetime`` and ``dropoff_datetime``."""
    return trips.withColumnsRenamed(
        {
            PICKUP_TIME_COLUMNS[service]: "pickup_datetime",
            DROPOFF_TIME_COLUMNS[service]: "dropoff_datetime",
        }
    )


def read_trips_by_service(
    spark: SparkSession, data_dir: str, *services: str
) -> dict[str, DataFrame]:
    """Read each service's raw trips, with standardized pickup and dropoff column names."""
    return {
        service: standardize_time_columns(
            read_table(spark, data_dir, f"{service}_trips"), service
        )
        for service in services
    }
