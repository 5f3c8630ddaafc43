"""Helpers for comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.schemas import RAW_TABLE_SCHEMAS
from tripline.session import build_session


def start_session(base_dir: Path) -> SparkSession:
    """Start a small local SparkSession that retries failed tasks once.

    The session time zone observes daylight saving time, to expose jobs that depend on that setting.
    """
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    spark = build_session("tests", "local[4,2]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 wall-clock time into a datetime."""
    return datetime.fromisoformat(iso_string)


def make_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return a table's data file paths, which change whenever their partition is rewritten."""
    return set(Path(table_dir).rglob("part-*"))


def write_parquet(
    path: Path, schema: StructType, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write literal rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def create_data_dir(path: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Create a data directory with the given rows, leaving all other raw tables empty."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        write_parquet(path / f"{name}.parquet", schema, tables.get(name, ()))
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
