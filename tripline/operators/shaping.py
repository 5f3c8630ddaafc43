"""Schema conformance, field parsing, unions and spines for gap filling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType

from tripline.functions.numbers import to_decimal
from tripline.functions.parsing import parse_as
from tripline.schemas import layout


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.range(1).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    Spark pushes a predicate below a projection by inlining the expression into it. It cannot do so
    through a generator such as ``explode``.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns named in ``schema`` into their declared types."""
    return df.withColumns(
        {field.name: parse_as(F.col(field.name), field.dataType) for field in schema}
    )


def unpack_fields(df: DataFrame, raw_struct: Column, schema: StructType) -> DataFrame:
    """Extract the ``schema`` fields from a struct of strings as typed columns with lowercase names.

    Fields arrive as strings because JSON producers are inconsistent about types: ``"2"`` and ``2.0``
    both parse to the integer 2. Malformed fields are null. ``is_object`` is false for a null struct.
    """
    struct_df = with_pushdown_barrier(df, "_object", raw_struct)
    select_exprs = [f"_object.`{name}` AS `{name.lower()}`" for name in schema.names]
    fields_df = struct_df.selectExpr(
        "*", "_object IS NOT NULL AS is_object", *select_exprs
    ).drop("_object")
    return parse_columns(
        fields_df, layout(**{field.name.lower(): field.dataType for field in schema})
    )


def split_fields(
    df: DataFrame, text_col: str, separator: str, names: Sequence[str]
) -> DataFrame:
    """Split delimited text into one string column per name, by position.

    Quoting is not supported. Missing fields are null and extra fields are ignored.
    """
    fields = F.split(text_col, re.sub(r"([^\w, ])", r"\\\1", separator), len(names) + 1)
    select_exprs = [
        f"get(_fields, {index}) AS `{name}`" for index, name in enumerate(names)
    ]
    return (
        df.withColumn("_fields", fields).selectExpr("*", *select_exprs).drop("_fields")
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``; values that cannot be cast become null."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    casts = {}
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type == "double" and isinstance(field.dataType, DecimalType):
            casts[field.name] = to_decimal(field.name, field.dataType)
        elif source_type not in (None, field.dataType.simpleString()):
            casts[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(casts) if casts else df


def select_and_cast(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, in schema order and cast to their declared types."""
    return cast_columns(df, schema).selectExpr(*(f"`{name}`" for name in schema.names))


def conform_to_schema(
    df: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a DataFrame to ``schema``, matching column names case-insensitively.

    Each field maps to the first source column with its name or, if it has a regex in ``patterns``,
    the first full match. Missing columns and values that cannot be cast become null.
    """
    patterns = patterns or {}
    source_cols = df.columns

    def resolve_column(name: str) -> Column:
        pattern = re.compile(patterns.get(name, re.escape(name)), re.IGNORECASE)
        matched_col = next(filter(pattern.fullmatch, source_cols), None)
        return F.lit(None) if matched_col is None else quoted_col(matched_col)

    return df.select(
        *(
            resolve_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def enforce_schema(
    df: DataFrame, schema: StructType, allow_extra: bool = False
) -> DataFrame:
    """Return ``df`` in schema column order, or raise ``SchemaMismatchError`` listing all errors."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    extra_cols = [name for name in actual if name not in expected]
    errors = [
        f"{name} should be {data_type} but is {actual.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if not allow_extra:
        errors += [f"{name} is not declared" for name in extra_cols]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.selectExpr(*(f"`{name}`" for name in (*expected, *extra_cols)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames on their common columns, recording each source name in ``tag_col``."""
    column_lists = [df.columns for df in dfs.values()]
    common_cols = [
        name
        for name in column_lists[0]
        if all(name in columns for columns in column_lists)
    ]
    return union_all(
        df.select(*common_cols, F.lit(name).alias(tag_col)) for name, df in dfs.items()
    )


def explode_matching_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit one row per input row and matching condition in a single scan; null counts as false."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    matched_df = df.filter(
        reduce(lambda left, right: left | right, conditions.values())
    )
    return matched_df.select(F.explode(labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )


def date_spine(
    spark: SparkSession, start: date, end: date, output_col: str = "day"
) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets_df = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(output_col)
    )


def value_spine(
    spark: SparkSession, values: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per value, for filling in groups that have no data."""
    values_array = F.lit(list(values)).cast("array<string>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values_array).alias(output_col)
    )
