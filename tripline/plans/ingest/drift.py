"""Handle schema drift in uploads whose columns and types differ between files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_not_blank,
    parse_time,
)
from tripline.operators.joins import join_null_safe
from tripline.operators.shaping import (
    select_and_cast,
    conform_to_schema,
    empty_dataframe,
    union_all,
)
from tripline.schemas import NUMBER, TEXT, YELLOW_TRIPS_SCHEMA, layout, get_column_types
from tripline.session import materialize, new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.monthly import scans_by_layout
from tripline.sources.tables import ParquetTable, store, store_all
from tripline.sources.uploads import Uploads, parse_fields

log = logging.getLogger(__name__)

# Integer columns that some exports write as 1 and others as 1.0.
DRIFTING_COUNT_COLUMNS = ("passenger_count", "ratecodeid")

# Superset of the columns in yellow-trip uploads, each with the widest type it can have.
WIDENED_TRIPS_SCHEMA = layout(
    **get_column_types(YELLOW_TRIPS_SCHEMA)
    | dict.fromkeys(DRIFTING_COUNT_COLUMNS, NUMBER),
    airport_fee=NUMBER,
)

# One bit flag per value type, so a bitwise OR over a column gives the set of types it contains.
_INTEGER, _FRACTION, _TIME, _OTHER = 1, 2, 4, 8


def infer_column_types(uploads: Uploads) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    value = F.col("value")
    type_flag = (
        F.when(value.rlike(INTEGER_PATTERN), _INTEGER)
        .when(value.rlike(NUMBER_PATTERN), _FRACTION)
        .when(parse_time(value).isNotNull(), _TIME)
        .otherwise(_OTHER)
    )
    fields = F.posexplode(F.split("line_text", ",")).alias("at", "value")
    column_stats_df = (
        uploads.lines.select("file_name", fields)
        .filter(is_not_blank(value))
        .groupBy("file_name", "at")
        .agg(F.bit_or(type_flag).alias("kinds"), F.count("*").alias("filled"))
    )
    type_mask = F.col("kinds")
    inferred_type = (
        F.when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_FRACTION, _INTEGER | _FRACTION), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )
    header_fields = F.posexplode(F.split("header", ",")).alias("at", "column_name")
    return (
        uploads.headers.select("file_name", header_fields)
        .join(column_stats_df, ["file_name", "at"], "left")
        .select(
            "file_name",
            (F.col("at") + 1).cast("bigint").alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            F.zeroifnull("filled").alias("filled_values"),
        )
    )


def _with_named_fields(lines_df: DataFrame, file_metadata_df: DataFrame) -> DataFrame:
    """Add each ``WIDENED_TRIPS_SCHEMA`` field as a string, using its file's ``positions``."""
    field_exprs = [
        f"aligned[{index}] AS {name}"
        for index, name in enumerate(WIDENED_TRIPS_SCHEMA.names)
    ]
    return (
        join_null_safe(lines_df, file_metadata_df, ["file_name"], "left")
        .withColumn("fields", F.split("line_text", ","))
        .withColumn(
            "aligned",
            F.transform("positions", lambda position: F.get("fields", position - 1)),
        )
        .selectExpr("*", *field_exprs)
    )


def _build_schema_ddl(positions: Column) -> Column:
    """Build a file's schema DDL from its header, using bigint for all-integer drifting columns."""
    column_defs = [F.lit("file_name string")]
    for index, field in enumerate(WIDENED_TRIPS_SCHEMA):
        column_def = F.lit(f"{field.name} {field.dataType.simpleString()}")
        if field.name in DRIFTING_COUNT_COLUMNS:
            column_def = F.when(
                F.col(f"whole_{field.name}"), f"{field.name} bigint"
            ).otherwise(column_def)
        column_defs.append(F.when(positions[index] > 0, column_def))
    return F.concat_ws(", ", *column_defs)


def _infer_file_schemas(uploads: Uploads) -> DataFrame:
    """Return the schema DDL (``layout``) and its hash (``layout_id``) for each file with data.

    ``positions`` holds each ``WIDENED_TRIPS_SCHEMA`` field's 1-based header index, or 0 if absent.
    """
    header = F.split(F.lower("header"), ",")
    positions = F.transform(
        F.lit(WIDENED_TRIPS_SCHEMA.names), lambda name: F.array_position(header, name)
    )
    positions_df = uploads.headers.select(
        "file_name", positions.cast("array<int>").alias("positions")
    )

    def has_only_integers(name: str) -> Column:
        value = F.col(name)
        return F.bool_and(F.when(is_not_blank(value), value.rlike(INTEGER_PATTERN)))

    return (
        _with_named_fields(uploads.lines, materialize(positions_df))
        .groupBy("file_name", "positions")
        .agg(
            *(
                has_only_integers(name).alias(f"whole_{name}")
                for name in DRIFTING_COUNT_COLUMNS
            )
        )
        .withColumn("layout", _build_schema_ddl(F.col("positions")))
        .select("file_name", "positions", "layout", F.md5("layout").alias("layout_id"))
    )


def convert_by_schema(uploads: Uploads, folder: str) -> list[str]:
    """Write trip uploads as Parquet, one subfolder per distinct schema, and return the paths.

    Lines are parsed once and partitioned by schema, so each conversion reads only its own rows.
    """
    spark = uploads.lines.sparkSession
    file_schemas_df = materialize(_infer_file_schemas(uploads))
    parsed_df = parse_fields(
        _with_named_fields(uploads.lines, file_schemas_df), WIDENED_TRIPS_SCHEMA
    )
    parsed_df = parsed_df.select("layout_id", "file_name", *WIDENED_TRIPS_SCHEMA.names)
    staging_table = ParquetTable.by_column(
        spark, new_scratch_path(spark, "step"), parsed_df.schema, "layout_id"
    )
    staging_table.append(parsed_df)

    dfs_by_schema_id = {
        schema_id: select_and_cast(
            staging_table.read(F.col("layout_id") == schema_id), StructType.fromDDL(ddl)
        )
        for schema_id, ddl in file_schemas_df.select("layout_id", "layout")
        .distinct()
        .collect()
    }
    store_all(dfs_by_schema_id, folder)
    return [f"{folder}/{schema_id}" for schema_id in sorted(dfs_by_schema_id)]


def union_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Union Parquet files with different schemas by column name, conforming them to ``schema``."""
    scans, unreadable_paths = scans_by_layout(spark, paths)
    if unreadable_paths:
        raise ValueError(f"not readable as Parquet: {', '.join(unreadable_paths)}")
    return union_all(
        [
            empty_dataframe(spark, schema),
            *(conform_to_schema(scan, schema) for scan in scans),
        ]
    )


def load_drifted_uploads(uploads: Uploads, folder: str) -> DataFrame:
    """Write trip uploads to ``converted`` and overwrite ``raw_trips`` with their union."""
    paths = convert_by_schema(uploads, f"{folder}/converted")
    schema = layout(file_name=TEXT, **get_column_types(WIDENED_TRIPS_SCHEMA))
    raw_df = store(
        union_parquet(uploads.lines.sparkSession, paths, schema), f"{folder}/raw_trips"
    )
    log.info("raw table holds %d rows from %d layouts", raw_df.count(), len(paths))
    return raw_df


def drifted_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single raw table from all uploads, reconciling their schemas."""
    uploads = Uploads.from_line_table(read_table(spark, data_dir, "landing_lines"))
    return load_drifted_uploads(uploads, new_scratch_path(spark, "drifted-files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload to detect schema drift."""
    return infer_column_types(
        Uploads.from_line_table(read_table(spark, data_dir, "landing_lines"))
    )
