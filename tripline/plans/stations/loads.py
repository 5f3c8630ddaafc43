"""Incremental loads of docking station snapshots (fetches) into stored tables.

Each job accepts one fetch or a backlog of many, with the same result as applying them in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.history import split_latest_snapshot, apply_scd2_by_timestamp
from tripline.operators.nested import get_property_values
from tripline.operators.ranking import deduplicate
from tripline.schemas import TEXT, TIME, layout
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import HistoryTable, ParquetTable

NUM_BUCKETS = 8
PROPERTIES_COLUMN = "additional_properties"

STATION_HISTORY_SCHEMA = layout(
    station_id=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    fetched_at=TIME,
    common_name=TEXT,
    nb_bikes=TEXT,
)


def get_latest_stations(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each station."""
    return deduplicate(fetches, ["station_id"], [F.desc("fetched_at")])


def load_stations(
    fetches: DataFrame, path: str, mode: str = "merge", buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Load the latest record for each station and return the table.

    Stations missing from ``fetches`` are retained in ``merge`` mode and deleted in ``replace``.
    """
    table = ParquetTable.by_key(
        fetches.sparkSession, path, fetches.schema, "station_id", buckets
    )
    if mode == "merge":
        table.merge(get_latest_stations(fetches), ["station_id"])
    elif mode == "replace":
        table.replace(get_latest_stations(fetches))
    else:
        raise ValueError(f"mode must be 'merge' or 'replace', not {mode!r}")
    return table.read()


def load_properties(
    fetches: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Load one row per station and property list entry, and return the table.

    All of a station's rows are replaced together (delete-insert). Fetched records with no
    properties are ignored, so the station's existing rows are retained.
    """
    properties = (
        get_latest_stations(fetches.filter(F.array_size(PROPERTIES_COLUMN) > 0))
        .select("*", F.posexplode(PROPERTIES_COLUMN).alias("at", "entry"))
        .select(
            "station_id",
            F.col("at").cast("bigint").alias("list_index"),
            F.col("entry.key").alias("prop_key"),
            F.col("entry.value").alias("prop_value"),
            "fetched_at",
        )
    )
    table = ParquetTable.by_key(
        fetches.sparkSession, path, properties.schema, "station_id", buckets
    )
    table.merge(properties, ["station_id"])
    return table.read()


def update_station_history(fetches: DataFrame, path: str) -> DataFrame:
    """Add an SCD2 version whenever a station's ``modified_at`` advances, and return the history."""
    history = HistoryTable(
        fetches.sparkSession, path, STATION_HISTORY_SCHEMA, ["station_id"]
    )
    current = history.open_versions()
    nb_bikes = F.get(get_property_values(F.col(PROPERTIES_COLUMN), "NbBikes"), 0).alias(
        "nb_bikes"
    )
    snapshots = fetches.select(
        "station_id", "fetched_at", "modified_at", "common_name", nb_bikes
    )
    history.update(
        apply_scd2_by_timestamp(
            current, snapshots, history.keys, "fetched_at", "modified_at"
        )
    )
    return history.read()


def _backfill_then_load_latest(
    spark: SparkSession, data_dir: str, load_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Backfill a new table from the earlier fetches, then load the latest as a scheduled run would."""
    path = new_scratch_path(spark, "stations")
    backlog, latest = split_latest_snapshot(
        read_table(spark, data_dir, "bike_points"), "fetched_at"
    )
    load_fn(backlog, path)
    return load_fn(latest, path)


def bike_points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches by station id and return each station with its property count."""
    stations = _backfill_then_load_latest(spark, data_dir, load_stations)
    with_counts = stations.withColumn(
        "property_count", F.array_size(PROPERTIES_COLUMN).cast("bigint")
    )
    return with_counts.drop(PROPERTIES_COLUMN)


def station_properties_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station's latest known properties into a child table."""
    return _backfill_then_load_latest(spark, data_dir, load_properties)


def station_history_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each station's name and bike count from the source timestamps."""
    return _backfill_then_load_latest(spark, data_dir, update_station_history)
