"""Parquet tables with overwrite, append and merge support.

Updates use Spark's dynamic partition overwrite to rewrite only the affected partitions. New files
are staged and swapped in when the job commits, so a lost executor causes a task retry but no data
loss. Each table supports one writer at a time, and the swap is per partition, not per table.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from functools import cached_property, partial, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.times import month_start
from tripline.operators.joins import join_null_safe
from tripline.operators.merges import delete_insert, anti_join_on_keys
from tripline.operators.shaping import (
    cast_columns,
    empty_dataframe,
    enforce_schema,
    union_all,
)
from tripline.schemas import TEXT, layout, get_column_types
from tripline.session import cached, estimate_size_bytes, run_concurrently
from tripline.sources import files

# Below this size per core, Spark coalesces shuffle partitions into fewer tasks than cores.
_COALESCE_BYTES = 1024 * 1024

_SCHEMA_FILE = "_schema.json"

OPEN_PARTITION = "open"


def store(rows: DataFrame, path: str, file_count: int | None = None) -> DataFrame:
    """Overwrite an unpartitioned table and read it back. ``file_count`` repartitions it evenly."""
    files.require_safe_overwrite(rows, path)
    output_df = rows if file_count is None else rows.repartition(file_count)
    output_df.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``store``, each to ``<folder>/<name>``."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(store, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_split_tables(
    rows: DataFrame, folder: str, column: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite one ``<column>=<value>`` table per value, even if empty, and return their union.

    The input is computed once and not shuffled, regardless of the number of tables.
    """
    spark = rows.sparkSession
    partitioned_table = ParquetTable.by_column(spark, folder, rows.schema, column)
    partitioned_table.replace(rows)
    written_dirs = {entry.name for entry in files.list_folder(spark, folder)}
    missing_dirs = {f"{column}={value}" for value in values} - written_dirs
    store_all(
        dict.fromkeys(missing_dirs, empty_dataframe(spark, rows.schema).drop(column)),
        folder,
    )
    return partitioned_table.read()


def append_evolving(rows: DataFrame, path: str) -> DataFrame:
    """Append to an unpartitioned table with schema evolution and return the full table.

    New columns are null in existing rows. Changing a column's type raises ``SchemaMismatchError``,
    because files with conflicting types cannot be read together.
    """
    spark = rows.sparkSession
    schema = _merge_schema(_schema_of_files(spark, path), rows)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(files.escape_glob(path))


def _schema_of_files(spark: SparkSession, path: str) -> StructType:
    if not files.any_entry(spark, path):
        return layout()
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    return reader.parquet(files.escape_glob(path)).schema


def _merge_schema(schema: StructType, rows: DataFrame) -> StructType:
    common_schema = StructType(
        [field for field in schema if field.name in rows.columns]
    )
    enforce_schema(rows, common_schema, allow_extra=True)
    return layout(**get_column_types(schema) | get_column_types(rows.schema))


def _rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) < num_cores * _COALESCE_BYTES:
        # File creation overhead dominates small writes, so spread them across all cores.
        return rows.repartition(num_cores, *columns)
    return rows.hint("rebalance", *columns)


@dataclasses.dataclass(frozen=True, eq=False)
class ParquetTable:
    """A partitioned table that casts rows to its declared schema. A missing table reads as empty.

    ``partition_by`` maps each partition column to an expression over the declared columns.
    With ``rebalance``, writes shuffle by partition to produce fewer files, splitting partitions too
    large for one task. Disable it to skip the shuffle if the input is already grouped by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Mapping[str, Column]
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    def __post_init__(self) -> None:
        column = next(iter(self.partition_by))
        entry = files.any_entry(self.spark, self.path)
        if entry and not entry.name.startswith(f"{column}="):
            raise FileExistsError(
                f"{self.path} is not a table by {column}: it holds {entry.name}"
            )

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        period: str = "month",
    ) -> ParquetTable:
        """Create a table partitioned by a ``month`` or ``day`` column derived from ``time``."""
        period_exprs = {
            "month": month_start(F.col(time)),
            "day": F.col(time).cast("date"),
        }
        return cls(spark, path, schema, {period: period_exprs[period]})

    @classmethod
    def by_key(
        cls, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
    ) -> ParquetTable:
        """Create a table hash-partitioned by ``key``. The number of buckets must never change."""
        return cls(
            spark, path, schema, {"bucket": F.pmod(F.xxhash64(key), F.lit(buckets))}
        )

    @classmethod
    def by_column(
        cls, spark: SparkSession, path: str, schema: StructType, column: str
    ) -> ParquetTable:
        """Create a table partitioned by a column with few values per task, such as the source."""
        return cls(spark, path, schema, {column: F.col(column)}, rebalance=False)

    def is_empty(self) -> bool:
        """Return whether no partition has been written yet."""
        return not files.any_entry(self.spark, self.path)

    def with_columns_of(self, batch: DataFrame) -> ParquetTable:
        """Return this table with its schema extended by previously added and new batch columns.

        The merged schema is saved to a sidecar file before the batch is written. Parquet footers
        are scanned only if that file is missing or truncated.
        """
        saved_schema = self._noted_schema()
        column_types = get_column_types(self.schema) | get_column_types(
            saved_schema or _schema_of_files(self.spark, self.path)
        )
        table = dataclasses.replace(
            self, schema=_merge_schema(layout(**column_types), batch)
        )
        if table.schema != saved_schema:
            table.note_schema()
        return table

    def note_schema(self) -> None:
        """Save the declared schema for ``with_columns_of``. It must cover all stored columns."""
        files.write_text(self.spark, f"{self.path}/{_SCHEMA_FILE}", self.schema.json())

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing. Call before joins that add columns to shuffle less data."""
        with_partitions_df = rows.withColumns(dict(self.partition_by))
        return _rebalance_by(with_partitions_df, list(self.partition_by)).to(
            rows.schema
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` may reference partition columns to enable partition pruning."""
        df = self._scan() if where is None else self._scan().filter(where)
        return df.to(self.schema.toNullable())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the partitions for the given date or numeric values of the first partition column.

        Other partitions are not listed, which matters for tables with thousands of them.
        """
        column = next(iter(self.partition_by))
        partition_dirs = [f"{self.path}/{column}={value}" for value in values]
        existing_dirs = [
            files.escape_glob(d) for d in partition_dirs if files.exists(self.spark, d)
        ]
        if not existing_dirs:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_dirs).to(self.schema.toNullable())

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by the batch."""
        if self.is_empty():
            return empty_dataframe(self.spark, self.schema)
        return self.read(self._among(self._partitions_of(batch)))

    def newest(self, time: str) -> datetime | None:
        """Return the maximum of the partitioning timestamp from the latest non-empty partition."""
        for entry in reversed(files.list_folder(self.spark, self.path)):
            period = entry.name.partition("=")[2]
            if period[:1].isdigit():
                timestamps_df = self.read_partitions([period]).select(time)
                if latest_row := timestamps_df.orderBy(F.desc(time)).first():
                    return latest_row[time]
        return None

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        files.require_safe_overwrite(rows, self.path)
        self._writer(rows).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(rows).save(mode="append")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, which may be read from this table."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )

    def merge(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently replace the existing rows for each key in the batch with the batch's rows.

        With unique batch keys this is an upsert. The keys must determine the partition values.
        The batch is computed once.
        """
        if self.is_empty():
            self.replace_partitions(batch)
            return
        with cached(batch):
            if affected_partitions := self._partitions_of(batch):
                self.replace_partitions(
                    delete_insert(
                        self.read(self._among(affected_partitions)), batch, keys
                    )
                )

    def delete(self, condition: Column, then_insert: DataFrame | None = None) -> None:
        """Delete rows matching the condition, optionally inserting others in the same write."""
        matched_partitions = (
            []
            if self.is_empty()
            else self._partitions_holding(self._located(condition))
        )
        affected_partitions = matched_partitions + (
            [] if then_insert is None else self._partitions_of(then_insert)
        )
        if affected_partitions:
            retained_df = self.read(
                self._among(affected_partitions) & ~F.coalesce(condition, F.lit(False))
            )
            self._rewrite(
                matched_partitions,
                (
                    retained_df
                    if then_insert is None
                    else union_all([retained_df, then_insert])
                ),
            )

    def delete_keys(self, keys: DataFrame, partitions: Column) -> None:
        """Delete rows matching any row of ``keys``, within the ``partitions`` filter."""
        if self.is_empty():
            return
        matched_df = join_null_safe(
            self._located(partitions), keys, keys.columns, "left_semi"
        )
        if matched_partitions := self._partitions_holding(matched_df):
            self._rewrite(
                matched_partitions,
                self.read_without(keys, self._among(matched_partitions)),
            )

    def read_without(self, keys: DataFrame, where: Column) -> DataFrame:
        """Read the rows ``delete_keys`` would keep, via an anti join so Spark can handle skew."""
        return anti_join_on_keys(self.read(where), keys, keys.columns)

    def _noted_schema(self) -> StructType | None:
        if files.exists(self.spark, schema_path := f"{self.path}/{_SCHEMA_FILE}"):
            with suppress(json.JSONDecodeError):
                return StructType.fromJson(
                    json.loads(files.read_text(self.spark, schema_path))
                )
        return None

    def _rewrite(self, matched_partitions: Sequence[Row], rows: DataFrame) -> None:
        self.replace_partitions(rows)

        # Dynamic overwrite skips partitions with no remaining rows, so clear their stale files.
        old_files = [unquote(partition.some_file) for partition in matched_partitions]
        stale_dirs = [
            path.rsplit("/", 1)[0]
            for path in old_files
            if files.exists(self.spark, path)
        ]
        empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
        run_concurrently(
            self.spark, [partial(store, empty_df, folder) for folder in stale_dirs]
        )

    @cached_property
    def _stored_schema(self) -> StructType:
        return (
            empty_dataframe(self.spark, self.schema)
            .withColumns(dict(self.partition_by))
            .schema
        )

    def _scan(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            files.escape_glob(self.path)
        )

    def _partitions_of(self, rows: DataFrame) -> list[Row]:
        partition_cols = [expr.alias(name) for name, expr in self.partition_by.items()]
        return rows.select(*partition_cols).distinct().collect()

    def _located(self, condition: Column) -> DataFrame:
        return (
            self._scan()
            .filter(condition)
            .withColumn("_file", F.col("_metadata.file_path"))
        )

    def _partitions_holding(self, matched_df: DataFrame) -> list[Row]:
        distinct_files_df = matched_df.select(*self.partition_by, "_file").distinct()
        files_by_partition = distinct_files_df.groupBy(*self.partition_by)
        return files_by_partition.agg(F.min("_file").alias("some_file")).collect()

    def _among(self, partitions: Sequence[Row]) -> Column:
        def build_column_filter(name: str) -> Column:
            values = {partition[name] for partition in partitions}
            in_values = F.col(name).isin(sorted(map(str, values - {None})))
            return in_values | F.col(name).isNull() if None in values else in_values

        return reduce(and_, map(build_column_filter, self.partition_by))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.withColumns(dict(self.partition_by))
        if self.rebalance:
            rows = _rebalance_by(rows, list(self.partition_by))
        rows = cast_columns(rows, self.schema)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)


def get_open_closed_table(
    spark: SparkSession, path: str, schema: StructType
) -> ParquetTable:
    """Return a table of open (mutable) and closed rows, partitioned by an added ``closed_by``.

    Each update overwrites the open partition and adds a new partition for the rows it closes, so
    its cost does not grow with the table and files of closed rows are never rewritten.
    """
    table_schema = layout(**get_column_types(schema), closed_by=TEXT)
    return ParquetTable.by_column(spark, path, table_schema, "closed_by")


def closed_by(is_open: Column, update_label: str) -> Column:
    """Return a row's partition value in a ``get_open_closed_table`` table for the given update."""
    return F.when(is_open, OPEN_PARTITION).otherwise(update_label)


@dataclasses.dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 table with ``valid_from`` and ``valid_to``, partitioned by the closing update.

    Each update writes the open and newly closed versions in a single write. Older versions are
    never read, so updates do not slow down as the history grows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read all versions."""
        return self._table.read().drop("closed_by")

    def open_versions(self) -> DataFrame:
        """Read the current version of each key."""
        return self._table.read_partitions([OPEN_PARTITION]).drop("closed_by")

    def update(self, versions: DataFrame) -> None:
        """Write an update holding all previously open versions, closed or not, and new versions."""
        # Derive the label from the open partition's files so a retry overwrites the first attempt.
        open_files = files.list_folder(
            self.spark, f"{self.path}/closed_by={OPEN_PARTITION}"
        )
        label = hashlib.sha256(
            " ".join(file.name for file in open_files).encode()
        ).hexdigest()[:16]
        partition_col = closed_by(F.col("valid_to").isNull(), f"update-{label}")
        self._table.replace_partitions(versions.withColumn("closed_by", partition_col))

    @cached_property
    def _table(self) -> ParquetTable:
        return get_open_closed_table(self.spark, self.path, self.schema)
