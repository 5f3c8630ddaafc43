"""End-to-end warehouse build: dimensions, trip fact, data quality checks and data marts."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripline.operators.checks import (
    AcceptedValues,
    AggregateCheck,
    Check,
    ChecksFailed,
    NotNull,
    ForeignKey,
    Tables,
    Unique,
    build_check_report,
    log_and_collect_failures,
)
from tripline.operators.shaping import select_and_cast
from tripline.plans.warehouse.dimensions import (
    VENDOR_CHECKS,
    build_vendor_dimension,
    build_zone_dimension,
)
from tripline.plans.warehouse.fact import WarehouseInputs, rebuild_fact, update_fact
from tripline.plans.warehouse.revenue import REPORT_KEY, aggregate_monthly_zone_revenue
from tripline.plans.warehouse.staging import stage_metered_trips
from tripline.schemas import PAYMENT_TYPES_SCHEMA
from tripline.session import run_concurrently, new_scratch_path
from tripline.sources.tables import store, store_all

SERVICE_TYPES = ("Green", "Yellow")
REPORT_TABLE = "monthly_zone_revenue"

FACT_CHECKS = (
    Unique("unique_location_id", "zones", ("location_id",)),
    Unique("unique_payment_type", "payment_types", ("payment_type",)),
    AggregateCheck("fact_not_empty", "trips", "count(*) > 0"),
    NotNull("not_null_vendor_id", "trips", "vendor_id"),
    NotNull("not_null_pickup_datetime", "trips", "pickup_datetime"),
    NotNull("not_null_total_amount", "trips", "total_amount"),
    AcceptedValues("accepted_service_type", "trips", "service_type", SERVICE_TYPES),
    AcceptedValues("accepted_payment_type", "trips", "payment_type", (1, 2, 3, 4, 5)),
    ForeignKey(
        "related_pickup_location", "trips", "pickup_location_id", "zones", "location_id"
    ),
    ForeignKey(
        "related_dropoff_location",
        "trips",
        "dropoff_location_id",
        "zones",
        "location_id",
    ),
)

MART_CHECKS = (
    *VENDOR_CHECKS,
    Unique("unique_report_row", REPORT_TABLE, REPORT_KEY),
    AcceptedValues(
        "accepted_report_service", REPORT_TABLE, "service_type", SERVICE_TYPES
    ),
    *(
        NotNull(f"not_null_report_{column}", REPORT_TABLE, column)
        for column in (
            *REPORT_KEY,
            "revenue_monthly_total_amount",
            "total_monthly_trips",
        )
    ),
)


def _run_tests(
    checks: tuple[Check, ...], tables: Tables, path: str, strict: bool
) -> None:
    """Write the check report and register each check's failing rows as a temp view."""
    failures = log_and_collect_failures(store(build_check_report(checks, tables), path))
    for check in checks:
        check.offenders(tables).createOrReplaceTempView(f"failed_{check.name}")
    if failures and strict:
        raise ChecksFailed(failures)


def build_warehouse(
    raw: WarehouseInputs,
    folder: str,
    development: bool = False,
    incremental: bool = False,
    stop_on_failure: bool = True,
    lookback: timedelta = timedelta(0),
) -> dict[str, DataFrame]:
    """Build all layers in dependency order and return the tables keyed by subdirectory name.

    ``development`` limits the build to January 2019. ``incremental`` merges new trips into the fact
    table instead of overwriting it, including late arrivals and corrections within ``lookback``.

    Check results are written to ``fact_tests`` and ``mart_tests``, and each check's failing rows
    are exposed as the temp view ``failed_<check>``. With ``stop_on_failure``, a failed check raises
    ``ChecksFailed`` before downstream tables are written; otherwise it is only reported.
    """
    lookups = {
        "zones": build_zone_dimension(raw.zones),
        "payment_types": select_and_cast(raw.payments, PAYMENT_TYPES_SCHEMA),
    }
    load_fn = partial(update_fact, lookback=lookback) if incremental else rebuild_fact
    staged = stage_metered_trips(raw.green, raw.yellow, development)
    load_fact = partial(load_fn, staged, *lookups.values(), f"{folder}/trips")
    load_lookups = partial(store_all, lookups, folder)
    fact_table, tables = run_concurrently(
        staged.sparkSession, [load_fact, load_lookups]
    )
    trips = tables["trips"] = fact_table.read()

    marts = {
        "vendors": build_vendor_dimension(trips),
        REPORT_TABLE: aggregate_monthly_zone_revenue(trips),
    }
    run_fact_checks = partial(
        _run_tests, FACT_CHECKS, tables, f"{folder}/fact_tests", stop_on_failure
    )

    def build_marts() -> dict[str, DataFrame]:
        mart_tables = store_all(marts, folder)
        _run_tests(MART_CHECKS, mart_tables, f"{folder}/mart_tests", stop_on_failure)
        return mart_tables

    if stop_on_failure:
        run_fact_checks()
        return tables | build_marts()
    stored_marts, _ = run_concurrently(
        trips.sparkSession, [build_marts, run_fact_checks]
    )
    return tables | stored_marts


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return revenue by pickup zone, month and service.

    Raw trips always contain some invalid records, so failed checks are reported but are not fatal.
    """
    raw = WarehouseInputs.read(spark, data_dir)
    folder = new_scratch_path(spark, "warehouse")
    return build_warehouse(raw, folder, stop_on_failure=False)[REPORT_TABLE]


def warehouse_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fail-fast build and return the check report for the fact and lookup tables."""
    folder = new_scratch_path(spark, "warehouse")
    with suppress(ChecksFailed):
        build_warehouse(WarehouseInputs.read(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/fact_tests")
