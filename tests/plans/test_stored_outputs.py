"""Test job outputs on disk and the effect of job parameters against hand-computed values."""

from datetime import date, timedelta

import pytest

from tests.builders import NOON, seconds_after_noon, trip
from tests.support import as_multiset, create_data_dir, list_data_files, make_df
from tripline.plans.reports.for_hire import code_high_volume_trips
from tripline.plans.reports.operations import dashboard_panels
from tripline.plans.reports.revenue import (
    compare_hourly_revenue,
    write_location_revenue,
)
from tripline.plans.retail.invoices import export_revenue, split_export
from tripline.schemas import (
    HIGH_VOLUME_TRIPS_SCHEMA,
    METERED_TRIP_SCHEMAS,
    RAW_TABLE_SCHEMAS,
    RETAIL_LINES_SCHEMA,
    ZONES_SCHEMA,
)
from tripline.session import settings
from tripline.streaming.windows import audit_lateness

INVOICE_LINES = [
    ("1", "ab", "Mug", "2", "1.5", str(NOON), None, "Norway"),
    ("2", None, "Cup", " 1 ", "4", str(NOON), None, "Norway"),
    ("C3", "ab", "Mug", "2.0", "1.5", "soon", None, "Norway"),
    ("4", "ab", "Mug", None, "1.5", str(NOON), None, "Norway"),
]


def test_high_volume_trips_are_repartitioned_into_24_files(spark, tmp_path):
    result_df = code_high_volume_trips(
        make_df(spark, HIGH_VOLUME_TRIPS_SCHEMA, [trip()] * 200), str(tmp_path)
    )
    assert len(list_data_files(tmp_path)) == len(result_df.inputFiles()) == 24


def test_hourly_revenue_writes_20_files_and_comparison_keeps_unknown_locations(
    spark, tmp_path
):
    trips = [trip(seconds_after_noon(3600 * hour)) for hour in range(100)]
    green_df = make_df(
        spark, METERED_TRIP_SCHEMAS["green"], [*trips, trip(pulocationid=999)]
    )
    yellow_df = make_df(spark, METERED_TRIP_SCHEMAS["yellow"], trips)
    with_zones_df = compare_hourly_revenue(
        green_df, yellow_df, make_df(spark, ZONES_SCHEMA, [(1,)]), str(tmp_path)
    )
    assert [
        len(list_data_files(tmp_path / service)) for service in ("green", "yellow")
    ] == [20, 20]
    unmatched_df = spark.read.parquet(f"{tmp_path}/side_by_side").filter(
        "location_id != 1"
    )
    assert unmatched_df.collect() == [(NOON, 999, 12.5, 1, None, None)]
    assert (
        with_zones_df.count()
        == spark.read.parquet(f"{tmp_path}/with_zones").count()
        == 100
    )


def test_location_revenue_writes_single_file(spark, tmp_path):
    trips = [trip(pulocationid=location_id) for location_id in range(50)]
    raw_dir = create_data_dir(tmp_path / "raw", green_trips=trips)
    report_dir = tmp_path / "report"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        report_df = write_location_revenue(
            spark, f"{raw_dir}/green*", f"{raw_dir}/yellow*", str(report_dir)
        )
    assert (report_df.count(), len(list_data_files(report_dir))) == (50, 1)


def test_retail_split_overwrites_raw_clean_and_rejected_tables(spark, tmp_path):
    for _ in range(2):
        split_export(make_df(spark, RETAIL_LINES_SCHEMA, INVOICE_LINES), str(tmp_path))
    assert as_multiset(spark.read.parquet(f"{tmp_path}/raw_lines")) == as_multiset(
        INVOICE_LINES
    )
    clean_df = spark.read.parquet(f"{tmp_path}/lines/status=clean")
    assert as_multiset(
        clean_df.select("quantity", "unitprice", "invoicedate")
    ) == as_multiset([(2, 1.5, NOON), (1, 4.0, NOON)])
    rejected_df = spark.read.parquet(f"{tmp_path}/lines/status=rejected")
    assert rejected_df.select("raw_quantity", "raw_invoicedate").collect() == [
        ("2.0", "soon")
    ]


def test_retail_export_writes_non_null_labels_and_returns_total_revenue(
    spark, tmp_path
):
    result = export_revenue(
        make_df(spark, RETAIL_LINES_SCHEMA, INVOICE_LINES), str(tmp_path)
    )
    assert result.total_revenue == 7.0
    assert spark.read.text(f"{tmp_path}/labels").collect() == [("AB | NORWAY",)]


@pytest.mark.parametrize(
    "end_day, days, expected", [(3, 1, (1, 100.0)), (4, 2, (2, 50.0))]
)
def test_dashboard_respects_end_date_and_window_length(spark, end_day, days, expected):
    states = enumerate(["SUCCESS", "FAILED", "FAILED"])
    runs = [
        {"run_state": state, "started_at": seconds_after_noon(86_400 * day)}
        for day, state in states
    ]
    runs_df = make_df(spark, RAW_TABLE_SCHEMAS["flow_runs"], runs)
    panels_df = dashboard_panels(runs_df, date(2020, 3, end_day), days)
    assert (
        panels_df.filter("panel = 'success_rate'").select("runs", "success_pct").first()
        == expected
    )


@pytest.mark.parametrize(
    "length, delay, verdict", [(10, 5, "dropped"), (10, 6, "late"), (20, 0, "late")]
)
def test_lateness_audit_respects_window_length_and_watermark_delay(
    spark, length, delay, verdict
):
    schema = "partition_id bigint, msg_offset bigint, time timestamp_ntz"
    records_df = make_df(
        spark, schema, [(0, 0, seconds_after_noon(15)), (0, 1, seconds_after_noon(9))]
    )
    audit_df = audit_lateness(
        records_df, "time", timedelta(seconds=length), timedelta(seconds=delay)
    )
    assert as_multiset(audit_df.select("lateness_ms", "verdict")) == as_multiset(
        [(0, "on_time"), (6000, verdict)]
    )
