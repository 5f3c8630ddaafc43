"""Staging layer: standardize the column names and types of raw trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import in_range
from tripline.operators.checks import (
    AcceptedValues,
    AggregateCheck,
    AggregateComparison,
    ExpressionCheck,
    NotNull,
    build_check_report,
    run_checks,
)
from tripline.operators.shaping import select_and_cast, union_all
from tripline.schemas import MONEY, TEXT, TIME, LONG, layout
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table, standardize_time_columns
from tripline.sources.tables import store

# Development builds are limited to one month of pickups.
DEVELOPMENT_DATE_RANGE = (date(2019, 1, 1), date(2019, 2, 1))

STANDARD_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "sr_flag": "shared_ride_flag",
}

# Yellow cabs are street-hail only and charge no e-hail fee.
SERVICE_DEFAULTS = {"green": {}, "yellow": {"trip_type": 1, "ehail_fee": 0}}

STAGED_TRIPS_SCHEMA = layout(
    vendor_id=LONG,
    rate_code_id=LONG,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    store_and_fwd_flag=TEXT,
    passenger_count=LONG,
    trip_distance=MONEY,
    trip_type=LONG,
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    ehail_fee=MONEY,
    improvement_surcharge=MONEY,
    total_amount=MONEY,
    payment_type=LONG,
    service_type=TEXT,
)

STAGED_FHV_TRIPS_SCHEMA = layout(
    dispatching_base_num=TEXT,
    affiliated_base_number=TEXT,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    shared_ride_flag=LONG,
)

FHV_PICKUP_NOT_NULL_CHECK = NotNull("not_null_fhv_pickup", "fhv", "pickup_datetime")

STAGING_CHECKS = (
    NotNull("not_null_metered_pickup", "metered", "pickup_datetime"),
    AcceptedValues(
        "pickup_location_not_zero", "metered", "pickup_location_id", (0,), negate=True
    ),
    ExpressionCheck(
        "dropoff_not_before_pickup", "metered", "dropoff_datetime >= pickup_datetime"
    ),
    AggregateCheck(
        "payments_mostly_filled", "metered", "count(payment_type) >= 0.95 * count(*)"
    ),
    AggregateCheck("fares_vary", "metered", "min(fare_amount) < max(fare_amount)"),
    FHV_PICKUP_NOT_NULL_CHECK,
    ExpressionCheck("fhv_base_not_blank", "fhv", "trim(dispatching_base_num) <> ''"),
    AggregateCheck("some_fhv_trip_shared", "fhv", "count(shared_ride_flag) > 0"),
    AggregateComparison("fhv_loses_no_rows", "fhv", "raw_fhv"),
)


def _standardize(
    raw: DataFrame, service: str, required_column: str, development: bool
) -> DataFrame:
    trips = standardize_time_columns(raw, service).withColumnsRenamed(
        STANDARD_COLUMN_NAMES
    )
    if development:
        trips = trips.filter(
            in_range(F.col("pickup_datetime"), *DEVELOPMENT_DATE_RANGE)
        )
    return trips.filter(F.col(required_column).isNotNull())


def stage_trips(raw: DataFrame, service: str, development: bool = False) -> DataFrame:
    """Conform green or yellow trips to ``STAGED_TRIPS_SCHEMA``, dropping rows with no vendor ID."""
    constants = {**SERVICE_DEFAULTS[service], "service_type": service.capitalize()}
    trips = _standardize(raw, service, "vendor_id", development)
    return select_and_cast(
        trips.withColumns({name: F.lit(value) for name, value in constants.items()}),
        STAGED_TRIPS_SCHEMA,
    )


def stage_metered_trips(
    green: DataFrame, yellow: DataFrame, development: bool = False
) -> DataFrame:
    """Stage and union both services, registering a ``staged_<service>_trips`` view for each."""
    staged_dfs = []
    for service, raw in (("green", green), ("yellow", yellow)):
        staged_dfs.append(stage_trips(raw, service, development))
        staged_dfs[-1].createOrReplaceTempView(f"staged_{service}_trips")
    return union_all(staged_dfs)


def stage_for_hire_trips(raw: DataFrame, development: bool = False) -> DataFrame:
    """Stage for-hire trips with a non-null dispatching base.

    Registers the temp view ``staged_fhv_trips`` and logs the number of null pickup times.
    """
    trips = _standardize(raw, "fhv", "dispatching_base_num", development)
    staged = select_and_cast(trips, STAGED_FHV_TRIPS_SCHEMA)
    staged.createOrReplaceTempView("staged_fhv_trips")
    run_checks([FHV_PICKUP_NOT_NULL_CHECK], {"fhv": staged}, stop_on_failure=False)
    return staged


def _read_standard_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips").filter(
        F.col("file_layout") == "fhv"
    )


def _load_staged_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    green, yellow = (
        read_table(spark, data_dir, f"{service}_trips")
        for service in ("green", "yellow")
    )
    return stage_metered_trips(green, yellow)


def staged_trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write green and yellow trips to one table with standard column names, types and defaults."""
    return store(
        _load_staged_metered_trips(spark, data_dir),
        new_scratch_path(spark, "staged-trips"),
    )


def staged_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage for-hire vehicle (FHV) trips, excluding high-volume services."""
    return stage_for_hire_trips(_read_standard_fhv_trips(spark, data_dir))


def staging_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on staged trips to catch bad input before an expensive build."""
    raw_fhv = _read_standard_fhv_trips(spark, data_dir)
    tables = {
        "metered": _load_staged_metered_trips(spark, data_dir),
        "fhv": stage_for_hire_trips(raw_fhv),
        "raw_fhv": raw_fhv,
    }
    return build_check_report(STAGING_CHECKS, tables)
