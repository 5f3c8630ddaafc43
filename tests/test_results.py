"""Test that every job with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.support import assert_matches_sql
from tripline import plans
from tripline.cli import data_folder_jobs

# These jobs have no single correct result or cannot be expressed in SQL. See ``tests/plans``.
JOBS_WITHOUT_SQL = {
    "answer_questions_with_context",
    "approx_distinct_routes",
    "approx_total_percentiles",
    "distance_fare_sample",
    "document_embedding_store",
    "publish_avro_rides",
    "publish_trips_to_topic",
    "train_duration_model",
    "zone_flow_rank",
}

# Jobs that must return rows even for empty input, or whose control flow depends on the data.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "api_resources_load",
    "bike_points_upsert",
    "daily_volume_calendar",
    "drifted_files_union",
    "fare_histogram",
    "layer_count_reconciliation",
    "paged_rides_summary",
    "rides_cursor_load",
    "source_freshness",
    "stream_payment_sessions",
    "trip_column_profile",
    "trip_fact_incremental",
    "trip_fact_lookback",
    "warehouse_test_report",
]

JOBS = {job.__name__: job for job in data_folder_jobs()}

REFERENCE_SQL = {
    name.lower(): sql
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    if package.ispkg
    for name, sql in vars(importlib.import_module(f"{package.name}.sql")).items()
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL))
def test_result_matches_sql(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_result_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, REFERENCE_SQL[name])
