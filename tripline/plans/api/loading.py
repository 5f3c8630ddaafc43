"""Load API resources into normalized parent and child tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripline.operators.joins import join_null_safe
from tripline.operators.nested import (
    PARENT_ID,
    FlatTable,
    infer_schemas,
    normalize,
    validate_unique_names,
    snake_case,
)
from tripline.operators.shaping import empty_dataframe, parse_columns, union_all
from tripline.operators.user_code import RecordGenerator, flat_map_rows
from tripline.schemas import TEXT, layout
from tripline.session import (
    cached,
    run_with_shared_cache,
    new_scratch_path,
    repartition_small_input,
)
from tripline.sources import files
from tripline.sources.dataset import read_table
from tripline.sources.pages import (
    RECORD_KEY,
    RecordSelector,
    explode_page_records,
    unreadable_pages,
)
from tripline.sources.tables import append_evolving, store, store_all

log = logging.getLogger(__name__)

# Maps each resource that wraps its records in an object to the field that holds them.
SELECTORS = {"products": "products", "air_quality": "currentForecast"}

_WRITERS = {"replace": store, "append": append_evolving}


def read_resource_pages(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    """Read the stored API responses for one resource."""
    return read_table(spark, data_dir, "api_pages").filter(
        F.col("resource") == resource
    )


def set_aside_unreadable(
    pages: DataFrame, selector: RecordSelector, folder: str
) -> int:
    """Overwrite ``unreadable_pages`` with the pages that lack a record list; return their count."""
    if count := store(
        unreadable_pages(pages, selector), f"{folder}/unreadable_pages"
    ).count():
        log.warning("%d unreadable pages are in %s/unreadable_pages", count, folder)
    return count


def _truncate_stale_tables(
    spark: SparkSession,
    resources: Iterable[str],
    written_tables: Iterable[str],
    folder: str,
) -> None:
    """Truncate resource tables that received no rows, so stale rows cannot join to new records."""
    resources, written_tables = set(resources), set(written_tables)
    child_prefixes = tuple(f"{name}__" for name in resources)
    for entry in files.list_folder(spark, folder):
        matches_resource = entry.name in resources or entry.name.startswith(
            child_prefixes
        )
        if (
            matches_resource
            and entry.name not in written_tables
            and files.any_entry(spark, entry.path)
        ):
            schema = spark.read.parquet(entry.pattern).schema
            if entry.name in resources or PARENT_ID in schema.names:
                store(empty_dataframe(spark, schema), entry.path)


def _write(
    records: DataFrame,
    resources: Iterable[str],
    tables: list[FlatTable],
    folder: str,
    mode: str,
) -> list[FlatTable]:
    if mode not in _WRITERS:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    if mode == "replace":
        _truncate_stale_tables(
            records.sparkSession, resources, (t.name for t in tables), folder
        )
    writes = [
        partial(_WRITERS[mode], table.rows, f"{folder}/{table.name}")
        for table in tables
    ]
    return [
        replace(table, rows=rows)
        for table, rows in zip(tables, run_with_shared_cache(records, writes))
    ]


def _cast_records(records: DataFrame, schema: DataType | str) -> DataFrame:
    return records.select(*RECORD_KEY, F.col("record").try_cast(schema).alias("record"))


def load_resource(
    pages: DataFrame, name: str, schema: DataType | str, folder: str, mode: str
) -> dict[str, DataFrame]:
    """Write one resource with an explicit schema as normalized tables, and return them by name.

    ``mode`` is ``replace`` or ``append``. It has no default because an accidental append would
    duplicate the data.
    """
    records = _cast_records(explode_page_records(pages, SELECTORS.get(name)), schema)
    tables = _write(
        records, [name], normalize(records, name, "record", RECORD_KEY), folder, mode
    )
    return {table.name: table.rows for table in tables}


def load_generated(
    rows: DataFrame,
    generator: RecordGenerator,
    fields: str,
    folder: str,
    keys: Sequence[str] = ("load_id", "page_no"),
    from_text: bool = False,
) -> DataFrame:
    """Overwrite ``records`` with the generator's output for each input row, and log row counts.

    ``fields`` is the record schema in DDL, e.g. ``age bigint, mode string``. With ``from_text`` the
    generator yields string values, and any that cannot be parsed as their type become null.
    ``unreadable_rows`` is overwritten with the rows for which the generator raises
    ``UnreadableInputError``. Any other error leaves both tables unchanged.
    """
    schema = StructType.fromDDL(fields)
    generator_schema = (
        layout(**dict.fromkeys(schema.names, TEXT)) if from_text else schema
    )
    records, unreadable = flat_map_rows(rows, keys, generator, generator_schema)
    tables = {
        "records": parse_columns(records, schema) if from_text else records,
        "unreadable_rows": join_null_safe(unreadable, rows.drop("problem"), keys),
    }
    stored = store_all(tables, folder)
    for name, table in stored.items():
        log.info("%s/%s holds %d rows", folder, name, table.count())
    return stored["records"]


def _row_counts(spark: SparkSession, tables: list[FlatTable]) -> DataFrame:
    label_schema = layout(table_name=TEXT, parent_table=TEXT)
    labelled = [
        table.rows.select(F.lit(table.name), F.lit(table.parent)).toDF(
            *label_schema.names
        )
        for table in tables
    ]
    rows = union_all([empty_dataframe(spark, label_schema), *labelled])
    return rows.groupBy(*label_schema.names).agg(F.count("*").alias("row_count"))


def load_resources(
    pages: DataFrame, folder: str, mode: str, selectors: Mapping[str, str] = SELECTORS
) -> DataFrame:
    """Infer a schema for each ``resource`` in the pages and write it as normalized tables.

    Returns ``table_name``, ``parent_table`` and ``row_count`` for each non-empty table.
    ``replace`` also truncates any table of a loaded resource that receives no rows in this run.
    """
    tables = []
    with cached(
        explode_page_records(repartition_small_input(pages), selectors)
    ) as records:
        for resource, schema in infer_schemas(records, "resource", "record").items():
            resource_records = _cast_records(
                records.filter(F.col("resource") == resource), schema
            )
            tables += normalize(
                resource_records, snake_case(resource), "record", RECORD_KEY
            )
        validate_unique_names([table.name for table in tables], "the resources")
        resources = [
            snake_case(name)
            for (name,) in pages.select("resource").distinct().collect()
        ]
        stored = _write(records, resources, tables, folder, mode)
    return _row_counts(pages.sparkSession, stored)


def api_resources_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored API responses with inferred schemas, and list the resulting tables."""
    pages = read_table(spark, data_dir, "api_pages")
    return load_resources(pages, new_scratch_path(spark, "api-resources"), "replace")
