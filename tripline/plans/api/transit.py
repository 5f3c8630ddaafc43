"""City transport feeds: road accidents, line statuses and air-quality forecasts."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.json_values import json_text
from tripline.operators.nested import LIST_INDEX, PARENT_ID, ROW_ID, snake_case
from tripline.operators.ranking import top_k
from tripline.operators.running import with_row_number
from tripline.operators.shaping import union_with_source_tag
from tripline.operators.user_code import UnreadableInputError
from tripline.plans.api.loading import (
    SELECTORS,
    load_generated,
    load_resource,
    read_resource_pages,
    set_aside_unreadable,
)
from tripline.session import run_concurrently, new_scratch_path
from tripline.sources.pages import (
    RECORD_KEY,
    RecordSelector,
    decode_response,
    explode_page_records,
)
from tripline.sources.tables import store

ACCIDENT_SCHEMA = """struct<
    id: bigint, date: timestamp_ntz, borough: string, severity: string,
    casualties: array<struct<age: bigint, mode: string>>,
    vehicles: array<struct<type: string>>
>"""

LINE_SCHEMA = """struct<
    id: string, name: string, modeName: string,
    lineStatuses: array<struct<statusSeverity: bigint, statusSeverityDescription: string>>
>"""

CASUALTY_SCHEMA = """accident_id bigint, accident_time timestamp_ntz, borough string, severity string,
    age bigint, mode string"""

FORECAST_FIELDS = ("forecastType", "forecastBand", "forecastSummary")


def load_forecasts(
    pages: DataFrame, folder: str, selector: RecordSelector = SELECTORS["air_quality"]
) -> DataFrame:
    """Overwrite ``forecasts`` with the records ``selector`` extracts from air-quality responses."""
    fields = [
        json_text(F.col("record"), name).alias(snake_case(name))
        for name in FORECAST_FIELDS
    ]
    forecasts = explode_page_records(pages, selector).select(
        *RECORD_KEY, "fetched_at", *fields
    )
    stored, _ = run_concurrently(
        pages.sparkSession,
        [
            partial(store, forecasts, f"{folder}/forecasts"),
            partial(set_aside_unreadable, pages, selector, folder),
        ],
    )
    return stored


def air_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts from the stored air-quality responses."""
    pages = read_resource_pages(spark, data_dir, "air_quality")
    return load_forecasts(pages, new_scratch_path(spark, "air-quality"))


def _filter_dicts(value: object) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def _to_json(value: object) -> str | None:
    if isinstance(value, str):
        # JSON strings can contain unpaired surrogates, which cannot be encoded as UTF-8.
        return value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value)


def casualties_on(page: dict) -> Iterator[dict[str, str | None]]:
    """Yield each casualty in an accident response, for use with ``load_generated``.

    Records hold the ``CASUALTY_SCHEMA`` fields as strings.
    """
    accidents = decode_response(page["body"], parse_int=str, parse_float=str)
    if not isinstance(accidents, list):
        raise UnreadableInputError("not a list of accidents")
    for accident in _filter_dicts(accidents):
        for casualty in _filter_dicts(accident.get("casualties")):
            yield {
                "accident_id": _to_json(accident.get("id")),
                "accident_time": _to_json(accident.get("date")),
                **{
                    name: _to_json(accident.get(name))
                    for name in ("borough", "severity")
                },
                **{name: _to_json(casualty.get(name)) for name in ("age", "mode")},
            }


def generator_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per casualty from the stored accident responses using a generator."""
    pages = read_resource_pages(spark, data_dir, "accidents")
    folder = new_scratch_path(spark, "casualties")
    return load_generated(pages, casualties_on, CASUALTY_SCHEMA, folder, from_text=True)


def accident_casualty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accidents, count them by severity, and find the ten most common casualty modes."""
    pages = read_resource_pages(spark, data_dir, "accidents")
    folder = new_scratch_path(spark, "accidents")
    tables = load_resource(pages, "accidents", ACCIDENT_SCHEMA, folder, "append")

    def count_by(table: str, column: str) -> DataFrame:
        non_null_rows = tables[table].filter(F.col(column).isNotNull())
        return non_null_rows.groupBy(F.col(column).alias("label")).agg(
            F.count("*").alias("total")
        )

    order = [F.desc("total"), "label"]
    reports = {
        "severity": with_row_number(
            count_by("accidents", "severity"), [], order, "place"
        ),
        "casualty_mode": top_k(count_by("accidents__casualties", "mode"), order, 10),
    }
    return union_with_source_tag(reports, "report").select(
        "report", "label", "total", "place"
    )


def line_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transit lines and statuses as normalized tables, and join each status to its line."""
    pages = read_resource_pages(spark, data_dir, "line_status")
    folder = new_scratch_path(spark, "lines")
    tables = load_resource(pages, "line_status", LINE_SCHEMA, folder, "replace")
    lines = tables["line_status"].select(
        F.col(ROW_ID).alias(PARENT_ID), "name", "mode_name"
    )
    statuses = tables["line_status__line_statuses"].withColumnRenamed(
        LIST_INDEX, "list_index"
    )
    return statuses.join(lines, PARENT_ID).select(
        *RECORD_KEY, "list_index", "name", "mode_name", "status_severity_description"
    )
