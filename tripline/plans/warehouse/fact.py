"""Trip fact table: one row per metered trip, with zone, payment and duration attributes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.keys import surrogate_key
from tripline.functions.times import minutes_between, month_start, timestamp_literal
from tripline.operators.joins import enrich
from tripline.operators.ranking import deduplicate
from tripline.operators.shaping import enforce_schema
from tripline.plans.warehouse.dimensions import build_zone_dimension
from tripline.plans.warehouse.staging import STAGED_TRIPS_SCHEMA, stage_metered_trips
from tripline.schemas import MONEY, PICKUP_TIME_COLUMNS, TEXT, TIME, LONG, layout
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import ParquetTable

TRIP_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")

TRIP_FACT_SCHEMA = layout(
    trip_id=TEXT,
    vendor_id=LONG,
    service_type=TEXT,
    rate_code_id=LONG,
    pickup_location_id=LONG,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_location_id=LONG,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    passenger_count=LONG,
    trip_distance=MONEY,
    trip_type=LONG,
    trip_duration_minutes=LONG,
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    ehail_fee=MONEY,
    improvement_surcharge=MONEY,
    total_amount=MONEY,
    payment_type=LONG,
    payment_type_description=TEXT,
)

# Columns returned by the incremental load jobs.
_DISPLAY_COLUMNS = (
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "pickup_location_id",
    "dropoff_datetime",
    "total_amount",
)


@dataclass(frozen=True)
class WarehouseInputs:
    """The raw tables that the warehouse is built from."""

    green: DataFrame
    yellow: DataFrame
    zones: DataFrame
    payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> WarehouseInputs:
        """Read the raw input tables from ``data_dir``."""
        table_names = ("green_trips", "yellow_trips", "taxi_zones", "payment_types")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def known_before(self, month: date) -> WarehouseInputs:
        """Return a copy with only the trips whose pickup time and file month precede ``month``."""

        def filter_trips(trips: DataFrame, service: str) -> DataFrame:
            is_before_cutoff = F.col(PICKUP_TIME_COLUMNS[service]) < timestamp_literal(
                month
            )
            return trips.filter(
                is_before_cutoff & (F.col("file_month") < f"{month:%Y-%m}")
            )

        return replace(
            self,
            green=filter_trips(self.green, "green"),
            yellow=filter_trips(self.yellow, "yellow"),
        )


def deduplicate_trips(staged: DataFrame) -> DataFrame:
    """Deduplicate on ``TRIP_KEY``, preferring the earliest dropoff, then the highest total.

    This keeps a trip over its void record and a corrected tip over the original. The remaining
    columns act as tiebreakers, so the result is deterministic. A null payment type defaults to 0.
    """
    ranking_columns = (*TRIP_KEY, "dropoff_datetime", "total_amount")
    tiebreakers = [
        name
        for name in TRIP_FACT_SCHEMA.names
        if name in STAGED_TRIPS_SCHEMA.names and name not in ranking_columns
    ]
    order_by = [F.asc_nulls_last("dropoff_datetime"), F.desc_nulls_last("total_amount")]
    trips = staged.withColumn("payment_type", F.coalesce("payment_type", F.lit(0)))
    return deduplicate(
        trips, TRIP_KEY, [*order_by, *map(F.asc_nulls_last, tiebreakers)]
    )


def join_zone(trips: DataFrame, zones: DataFrame, trip_end: str) -> DataFrame:
    """Add the borough and zone for ``trip_end``, either ``pickup`` or ``dropoff``."""
    column_mapping = {f"{trip_end}_borough": "borough", f"{trip_end}_zone": "zone"}
    return enrich(
        trips, zones, f"{trip_end}_location_id", "location_id", column_mapping
    )


def enrich_trips(trips: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the surrogate key, duration, zones and payment description to deduplicated trips."""
    for trip_end in ("pickup", "dropoff"):
        trips = join_zone(trips, zones, trip_end)
    column_mapping = {"payment_type_description": "description"}
    return enrich(
        trips, payments, "payment_type", "payment_type", column_mapping
    ).withColumns(
        {
            "trip_id": surrogate_key(*map(F.col, TRIP_KEY)),
            "payment_type_description": F.coalesce(
                "payment_type_description", F.lit("Unknown")
            ),
            "trip_duration_minutes": minutes_between(
                F.col("pickup_datetime"), F.col("dropoff_datetime")
            ),
        }
    )


def get_fact_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the fact table, partitioned by pickup month. Prepare writes with ``fact_rows``."""
    partition_columns = {"month": month_start(F.col("pickup_datetime"))}
    return ParquetTable(
        spark, path, TRIP_FACT_SCHEMA, partition_columns, rebalance=False
    )


def fact_rows(
    table: ParquetTable, staged: DataFrame, zones: DataFrame, payments: DataFrame
) -> DataFrame:
    """Deduplicate staged trips, rebalance them for writing to ``table``, and enrich them.

    The surrogate key and lookup columns are added after both shuffles.
    """
    return enrich_trips(table.gathered(deduplicate_trips(staged)), zones, payments)


def rebuild_fact(
    staged: DataFrame, zones: DataFrame, payments: DataFrame, path: str
) -> ParquetTable:
    """Fully refresh the fact table. Fails if the new rows do not match ``TRIP_FACT_SCHEMA``."""
    table = get_fact_table(staged.sparkSession, path)
    table.replace(
        enforce_schema(fact_rows(table, staged, zones, payments), TRIP_FACT_SCHEMA)
    )
    table.note_schema()
    return table


def update_fact(
    staged: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    path: str,
    lookback: timedelta = timedelta(0),
) -> ParquetTable:
    """Upsert trips picked up after the table's high watermark, or all trips if it is empty.

    The watermark is the latest stored pickup time. Late-arriving trips and corrections are loaded
    only if they fall within ``lookback`` of it. New staged columns are added to the table schema
    and are null for existing rows. Nothing is written if no trips qualify.
    """
    table = get_fact_table(staged.sparkSession, path).with_columns_of(staged)
    if watermark := table.newest("pickup_datetime"):
        staged = staged.filter(
            F.col("pickup_datetime") > timestamp_literal(watermark) - F.lit(lookback)
        )
        if staged.isEmpty():
            return table
    batch = enforce_schema(
        fact_rows(table, staged, zones, payments), TRIP_FACT_SCHEMA, allow_extra=True
    )

    # The surrogate key includes the pickup time, so trips after the watermark cannot match an
    # existing row. Appending them is equivalent to a merge and avoids rewriting data.
    if watermark and not lookback:
        table.append(batch)
    else:
        table.merge(batch, ["trip_id"])
    return table


def merge_recent_trips(
    raw: WarehouseInputs, path: str, lookback: timedelta = timedelta(0)
) -> ParquetTable:
    """Stage raw trips and upsert them by ``trip_id``, from ``lookback`` before the watermark."""
    staged = stage_metered_trips(raw.green, raw.yellow)
    return update_fact(
        staged, build_zone_dimension(raw.zones), raw.payments, path, lookback
    )


def trip_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the trip fact table from all raw green and yellow trips."""
    raw = WarehouseInputs.read(spark, data_dir)
    path = new_scratch_path(spark, "fact")
    staged = stage_metered_trips(raw.green, raw.yellow)
    return rebuild_fact(
        staged, build_zone_dimension(raw.zones), raw.payments, path
    ).read()


def trip_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips delivered before July 2020, then run two incremental updates.

    Comparing the result with a full refresh shows which late arrivals an incremental load misses.
    """
    raw = WarehouseInputs.read(spark, data_dir)
    path = new_scratch_path(spark, "fact")
    merge_recent_trips(raw.known_before(date(2020, 7, 1)), path)
    staged = stage_metered_trips(raw.green, raw.yellow)
    zones = build_zone_dimension(raw.zones)
    for _ in range(2):
        fact_table = update_fact(staged, zones, raw.payments, path)
    return fact_table.read().select(*_DISPLAY_COLUMNS)


def trip_fact_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table as of January 2020, July 2020 and today, each with a 14-day lookback."""
    raw = WarehouseInputs.read(spark, data_dir)
    path = new_scratch_path(spark, "fact")
    for snapshot in (
        raw.known_before(date(2020, 1, 1)),
        raw.known_before(date(2020, 7, 1)),
        raw,
    ):
        fact_table = merge_recent_trips(snapshot, path, timedelta(days=14))
    return fact_table.read().select("trip_id", *_DISPLAY_COLUMNS)
