from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, seconds_after_noon, trip
from tests.support import (
    at,
    as_multiset,
    create_data_dir,
    list_data_files,
    get_executed_plan,
    make_df,
)
from tripline.operators.checks import ChecksFailed, build_check_report
from tripline.operators.shaping import SchemaMismatchError
from tripline.plans.warehouse.build import FACT_CHECKS, build_warehouse
from tripline.plans.warehouse.dimensions import (
    update_zone_history,
    build_zone_dimension,
)
from tripline.plans.warehouse.fact import (
    WarehouseInputs,
    fact_rows,
    get_fact_table,
    rebuild_fact,
    update_fact,
)
from tripline.plans.warehouse.revenue import aggregate_monthly_zone_revenue
from tripline.plans.warehouse.staging import stage_metered_trips, stage_trips
from tripline.schemas import (
    PAYMENT_TYPES_SCHEMA,
    RAW_TABLE_SCHEMAS,
    YELLOW_TRIPS_SCHEMA,
    ZONES_SCHEMA,
)
from tripline.sources import tables

LOOKUPS = {
    "taxi_zones": [(1, "North", "Harbour", None), (2, "South", "Market", None)],
    "payment_types": [(1, "Card")],
}


def make_staged_trips(spark, *trips):
    return stage_trips(make_df(spark, YELLOW_TRIPS_SCHEMA, trips), "yellow")


@pytest.fixture
def lookups(spark):
    zones_df = build_zone_dimension(make_df(spark, ZONES_SCHEMA, LOOKUPS["taxi_zones"]))
    return zones_df, make_df(spark, PAYMENT_TYPES_SCHEMA, LOOKUPS["payment_types"])


def test_failed_check_blocks_report_and_development_build_passes(spark, tmp_path):
    trips = [trip(at("2019-01-31 23:59:59")), trip(at("2019-02-01"), payment_type=9)]
    inputs = WarehouseInputs.read(
        spark, create_data_dir(tmp_path / "raw", green_trips=trips, **LOOKUPS)
    )
    warehouse_dir = tmp_path / "warehouse"

    with pytest.raises(ChecksFailed) as exc_info:
        build_warehouse(inputs, str(warehouse_dir))
    assert exc_info.value.failures == {"accepted_payment_type": 1}
    assert spark.table("failed_accepted_payment_type").first().payment_type == 9
    assert not (warehouse_dir / "monthly_zone_revenue").exists()

    report_df = build_warehouse(inputs, str(warehouse_dir), development=True)[
        "monthly_zone_revenue"
    ]
    assert report_df.select("pickup_zone", "total_monthly_trips").collect() == [
        ("Harbour", 1)
    ]


def test_fact_is_not_written_on_schema_mismatch(spark, tmp_path, lookups):
    mismatched_df = make_staged_trips(spark, trip()).withColumn(
        "fare_amount", F.col("fare_amount").cast("double")
    )
    with pytest.raises(SchemaMismatchError, match="fare_amount"):
        rebuild_fact(mismatched_df, *lookups, str(tmp_path / "fact"))
    assert not (tmp_path / "fact").exists()


def test_incremental_update_appends_only_newer_trips_and_evolves_schema(
    spark, tmp_path, lookups
):
    update_fact(make_staged_trips(spark, trip()), *lookups, str(tmp_path))
    initial_files = list_data_files(tmp_path)
    batch_df = make_staged_trips(
        spark,
        trip(seconds_after_noon(-1)),
        trip(total_amount=20.0),
        trip(seconds_after_noon(1)),
        trip(None),
    )
    for _ in range(2):
        fact_table = update_fact(
            batch_df.withColumn("airport_fee", F.lit(2)), *lookups, str(tmp_path)
        )
        assert as_multiset(
            fact_table.read().select("pickup_datetime", "total_amount", "airport_fee")
        ) == as_multiset(
            [(NOON, Decimal("12.5"), None), (seconds_after_noon(1), Decimal("12.5"), 2)]
        )
    assert initial_files < list_data_files(tmp_path)


def test_rerun_writes_nothing_and_reads_no_parquet_footers(
    spark, tmp_path, lookups, monkeypatch
):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    rebuild_fact(make_staged_trips(spark, trip()), *lookups, str(tmp_path))
    monkeypatch.delattr(tables, "_schema_of_files")
    batch_df = make_staged_trips(spark, trip(), trip(seconds_after_noon(1)))
    update_fact(batch_df, *lookups, str(tmp_path))
    mtimes_before = get_mtimes()
    assert update_fact(batch_df, *lookups, str(tmp_path)).read().count() == 2
    assert get_mtimes() == mtimes_before


def test_update_upserts_trips_within_lookback_window(spark, tmp_path, lookups):
    update_fact(make_staged_trips(spark, trip()), *lookups, str(tmp_path))
    batch_df = make_staged_trips(
        spark,
        trip(seconds_after_noon(-60)),
        trip(seconds_after_noon(-59)),
        trip(total_amount=20.0),
    )
    fact_table = update_fact(
        batch_df, *lookups, str(tmp_path), lookback=timedelta(minutes=1)
    )
    expected = [(seconds_after_noon(-59), Decimal("12.5")), (NOON, Decimal(20))]
    assert as_multiset(
        fact_table.read().select("pickup_datetime", "total_amount")
    ) == as_multiset(expected)


def test_zone_history_update_does_not_rewrite_previously_closed_versions(
    spark, tmp_path
):
    def apply_extract(zone, extracted_at):
        extract_df = make_df(
            spark,
            RAW_TABLE_SCHEMAS["zone_extracts"],
            [(1, None, zone, None, extracted_at)],
        )
        return update_zone_history(extract_df, str(tmp_path))

    january = at("2020-01-01")
    april = at("2020-04-01")
    july = at("2020-07-01")
    apply_extract("Pier", january)
    apply_extract("Harbour", april)
    closed_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "closed_by=open"
    )
    for _ in range(2):
        assert as_multiset(
            apply_extract("Pier", july).select("zone", "valid_from", "valid_to")
        ) == as_multiset(
            [("Pier", january, april), ("Harbour", april, july), ("Pier", july, None)]
        )
    assert closed_files and closed_files < list_data_files(tmp_path)


def test_fact_plan_has_two_shuffles_before_joins_and_hashing(
    spark, awkward_dir, tmp_path
):
    inputs = WarehouseInputs.read(spark, awkward_dir)
    trips_df = stage_metered_trips(inputs.green, inputs.yellow, development=True)
    fact_table = get_fact_table(spark, str(tmp_path))
    plan = get_executed_plan(
        fact_rows(
            fact_table, trips_df, build_zone_dimension(inputs.zones), inputs.payments
        )
    )
    _, *shuffle_inputs = plan.split("Exchange hashpartitioning")
    assert len(shuffle_inputs) == 2
    assert not any(
        token in subplan for token in ("Join", "md5") for subplan in shuffle_inputs
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert not any(
        token in plan for token in ("SortMergeJoin", "Python", "congestion_surcharge")
    )


def test_checks_and_report_each_scan_fact_table_once(spark, tmp_path, lookups):
    fact_df = rebuild_fact(
        make_staged_trips(spark, trip()), *lookups, str(tmp_path)
    ).read()
    dfs_by_name = dict(zip(("trips", "zones", "payment_types"), (fact_df, *lookups)))
    for result_df in (
        build_check_report(FACT_CHECKS, dfs_by_name),
        aggregate_monthly_zone_revenue(fact_df),
    ):
        assert get_executed_plan(result_df).count("FileScan parquet") == 1
