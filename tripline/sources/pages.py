"""Extract records from the JSON responses of paginated web APIs.

A pages DataFrame has ``load_id``, ``page_no`` and ``body`` columns. Others are passed through.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.json_values import (
    allow_duplicate_json_keys,
    is_json_object,
    json_array,
    parse_json,
)
from tripline.operators.user_code import UnreadableInputError, is_unreadable_error
from tripline.session import materialize, repartition_small_input

# Selects the records in a response: None for a top-level array, the name of an array field, a
# mapping from ``resource`` to field name, or a function from the decoded response to its records.
# The function raises ``UnreadableInputError`` to reject a response; any other error fails the job.
RecordSelector = str | Mapping[str, str] | Callable[[Any], Iterable[Any]] | None

# Takes a load ID and page number and returns the response body, or None if the page is missing.
PageFetcher = Callable[[int, int], str | None]

RECORD_KEY = ("load_id", "page_no", "record_index")

_EMPTY_LIST_PATTERN = r"\A[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+\z"


def make_url_fetcher(url_template: str, timeout_seconds: float = 60) -> PageFetcher:
    """Build a page fetcher from a URL template with ``{page}`` and optional ``{load}`` fields.

    Any error other than HTTP 404 fails the task, which Spark then retries.
    """

    def fetch(load_id: int, page_no: int) -> str | None:
        url = url_template.format(load=load_id, page=page_no)
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.read().decode()
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise

    return fetch


def fetch_pages(
    loads: DataFrame, fetch: PageFetcher, max_page: int, connections: int = 8
) -> DataFrame:
    """Call ``fetch(load_id, page_no)`` on the executors for pages 1 to ``max_page`` of each load.

    The responses are materialized, so downstream steps see the same pages without refetching.
    """

    @F.pandas_udf("string")
    def fetch_body_udf(load_ids: pd.Series, page_numbers: pd.Series) -> pd.Series:
        page_keys = zip(load_ids.tolist(), page_numbers.tolist())
        return pd.Series([fetch(*page_key) for page_key in page_keys], dtype=object)

    page_no_col = F.explode(F.sequence(F.lit(1), F.lit(max_page).cast("bigint")))
    requests_df = loads.withColumn("page_no", page_no_col).repartition(connections)
    return materialize(
        requests_df.withColumn("body", fetch_body_udf("load_id", "page_no"))
    )


def read_response_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read saved JSON responses as a pages DataFrame, treating each file as a one-page load."""
    return spark.read.text(pattern, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("load_id"),
        F.lit(1).cast("bigint").alias("page_no"),
        F.col("value").alias("body"),
    )


def truncate_at_first_empty_page(pages: DataFrame, max_page: int) -> DataFrame:
    """Keep each load's pages from 1 to ``max_page`` that precede its first empty-array response."""
    in_range_df = pages.where(F.col("page_no").between(1, max_page))
    first_empty_df = (
        in_range_df.where(F.col("body").rlike(_EMPTY_LIST_PATTERN))
        .groupBy(F.col("load_id").alias("_load"))
        .agg(F.min("page_no").alias("_end"))
    )
    is_past_end = (F.col("load_id") == F.col("_load")) & (
        F.col("page_no") >= F.col("_end")
    )
    return repartition_small_input(in_range_df).join(
        materialize(first_empty_df), is_past_end, "left_anti"
    )


def decode_response(body: str | None, **options: Callable[[str], object]) -> Any:
    """Parse a response body, raising ``UnreadableInputError`` unless it is standard JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON value")

    try:
        return json.loads(body or "", parse_constant=reject_constant, **options)
    except (ValueError, RecursionError) as error:
        raise UnreadableInputError(f"not JSON: {error}") from error


def _extract_records_with_udf(get_records: Callable[[Any], Iterable[Any]]) -> Column:
    def extract(body: str | None) -> str | None:
        try:
            return json.dumps(list(get_records(decode_response(body))), allow_nan=False)
        except Exception as error:
            if not is_unreadable_error(error):
                raise
            return None

    @F.pandas_udf("string")
    def extract_udf(bodies: pd.Series) -> pd.Series:
        return pd.Series([extract(body) for body in bodies], dtype=object)

    return json_array(F.try_parse_json(extract_udf("body")))


def _select_records(selector: RecordSelector) -> Column:
    """Return a page's records as an array of variants, or null if the page is unreadable."""
    if callable(selector):
        return _extract_records_with_udf(selector)
    if not isinstance(selector, Mapping):
        return parse_json(F.col("body"), selector, "array<variant>")
    records = _select_records(None)
    for resource, field in selector.items():
        records = F.when(
            F.col("resource") == resource, _select_records(field)
        ).otherwise(records)
    return records


def explode_page_records(
    pages: DataFrame, selector: RecordSelector = None
) -> DataFrame:
    """Explode pages into one row per JSON object, with ``record`` and zero-based ``record_index``.

    A callable selector is evaluated eagerly, so its errors surface before any table is modified.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    exploded_df = pages.select(
        "*", F.posexplode(_select_records(selector)).alias("record_index", "record")
    )
    objects_df = exploded_df.where(is_json_object(F.col("record"))).drop("body")
    records_df = objects_df.withColumn(
        "record_index", F.col("record_index").cast("bigint")
    )
    return materialize(records_df) if callable(selector) else records_df


def unreadable_pages(pages: DataFrame, selector: RecordSelector = None) -> DataFrame:
    """Return pages whose body is missing, is invalid JSON, or has no records array."""
    allow_duplicate_json_keys(pages.sparkSession)
    return pages.where(_select_records(selector).isNull())
