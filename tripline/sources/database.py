"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampNTZType

from tripline.session import cached, is_local_mode, get_shared_dir

log = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.tripline.database.url"
BATCH_SIZE = 100_000
MAX_LOAD_ATTEMPTS = 3

# Start-of-day literals in portable JDBC escape syntax.
_DATE_LITERAL_TEMPLATES = {
    DateType: "{{d '{}'}}",
    TimestampNTZType: "{{ts '{} 00:00:00'}}",
}

# Concurrent inserts into one Derby table cause contention, so serialize them with table locks.
_DERBY_BULK_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.logBufferSize": "1048576",
}


@dataclass(frozen=True)
class Database:
    """A JDBC client. ``connections`` limits how many tasks access the database concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, rows: DataFrame, table: str, batch_size: int = BATCH_SIZE) -> int:
        """Overwrite the table's data and schema using batched inserts and return the row count.

        If an executor is lost just after a task commits, the retried task inserts duplicates. The
        row count is therefore validated after the write, and the load is retried on a mismatch.
        """
        with cached(rows):
            expected_count = rows.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._write(rows, table, "overwrite", batch_size)
                if (actual_count := self.count(table)) == expected_count:
                    return actual_count
                log.warning(
                    "%s holds %d rows instead of %d",
                    table,
                    actual_count,
                    expected_count,
                )
        raise RuntimeError(
            f"{table} has the wrong number of rows after {MAX_LOAD_ATTEMPTS} loads"
        )

    def append(self, rows: DataFrame, table: str, batch_size: int = BATCH_SIZE) -> None:
        """Append rows with at-least-once semantics, creating the table if it does not exist."""
        self._write(rows, table, "append", batch_size)

    def insert_new(self, rows: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Insert one row per key not yet in the table. Idempotent across retries and reruns.

        Rows are deduplicated into a new staging table, then copied with a single statement. The
        target table and a unique index on the keys are created if needed.
        """
        self.append(rows.limit(0), table)
        staging_table = f"{table}_staged_{uuid.uuid4().hex[:8]}"
        self.replace(rows.dropDuplicates(list(keys)), staging_table)
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            quoted_keys = [_quote_identifier(connection, key) for key in keys]
            column_list = ", ".join(
                _quote_identifier(connection, name) for name in rows.columns
            )
            match_condition = " AND ".join(
                f"kept.{key} = fresh.{key}" for key in quoted_keys
            )
            if keys[0] not in _get_leading_index_columns(connection, table):
                index_name = f"{_get_unqualified_name(table)}_key"
                key_list = ", ".join(quoted_keys)
                statement.execute(
                    f"CREATE UNIQUE INDEX {index_name} ON {table} ({key_list})"
                )
            statement.execute(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table} fresh "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} kept WHERE {match_condition})"
            )
            statement.execute(f"DROP TABLE {staging_table}")

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, using the schema reported by the database.

        The read is range-partitioned on a date, timestamp or integer column, preferring indexed
        columns and then temporal ones. A table with no such column is read over one connection.
        """
        unpartitioned_df = self._load(table)
        splittable_types = (TimestampNTZType, DateType, IntegralType)
        candidates = [
            column
            for column in unpartitioned_df.schema
            if isinstance(column.dataType, splittable_types)
        ]
        if not candidates:
            return unpartitioned_df
        with self._connection() as connection:
            indexed_columns = _get_leading_index_columns(connection, table)
            column = min(
                candidates,
                key=lambda c: (c.name not in indexed_columns, _is_integer(c)),
            )
            name = _quote_identifier(connection, column.name)
        split_points = (
            self._even_cuts(table, name)
            if _is_integer(column)
            else self._day_cuts(table, name)
        )
        if not split_points:
            return unpartitioned_df
        literal_template = (
            "{}"
            if _is_integer(column)
            else _DATE_LITERAL_TEMPLATES[type(column.dataType)]
        )
        bounds = list(map(literal_template.format, split_points))
        predicates = [
            f"{name} < {bounds[0]} OR {name} IS NULL",
            *(f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)),
            f"{name} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._settings()
        )

    def count(self, table: str) -> int:
        """Return the row count, pushing the aggregation down to the database."""
        return self._load(
            f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        ).first()[0]

    def query(
        self, sql: str, tables: Sequence[str], /, **parameters: object
    ) -> DataFrame:
        """Run Spark SQL over the given tables, registered as views under their unqualified names.

        Use ``:name`` in the query to reference a named parameter.
        """
        for table in tables:
            self.read(table).createOrReplaceTempView(_get_unqualified_name(table))
        return self.spark.sql(sql, args=parameters)

    def _even_cuts(self, table: str, column: str) -> list[int]:
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) ends"
        low, high = self._load(bounds_query).first()
        steps = () if low is None else range(1, self.connections)
        return sorted(
            {low + (high - low + 1) * step // self.connections for step in steps}
        )

    def _day_cuts(self, table: str, column: str) -> list[str]:
        """Return split dates that balance row counts, so outlier timestamps do not cause skew."""
        day_expr = f"CAST({column} AS DATE)"
        counts_query = f"SELECT {day_expr} AS on_day, COUNT(*) AS row_total FROM {table} GROUP BY {day_expr}"
        counts = dict(
            sorted(self._load(f"({counts_query}) per_day").dropna().collect())
        )
        offsets = accumulate(counts.values(), initial=0)
        total = sum(counts.values())
        last_day_by_bucket = {
            offset * self.connections // total: day
            for day, offset in zip(counts, offsets)
        }
        return [day.isoformat() for day in last_day_by_bucket.values()][:-1]

    def _load(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self._settings())

    def _write(self, rows: DataFrame, table: str, mode: str, batch_size: int) -> None:
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=batch_size
        )
        writer.jdbc(self.url, table, mode, self._settings())

    def _settings(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.properties, "preferTimestampNTZ": "true"}

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a raw JDBC connection. Spark must already have loaded the JDBC driver."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = self.spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection


def _is_integer(column: StructField) -> bool:
    return isinstance(column.dataType, IntegralType)


def _get_unqualified_name(table: str) -> str:
    return table.rpartition(".")[2].strip('"`')


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote_char = connection.getMetaData().getIdentifierQuoteString()
    return quote_char + name.replace(quote_char, 2 * quote_char) + quote_char


def _get_leading_index_columns(connection: JavaObject, table: str) -> set[str]:
    """Return each index's leading column. Databases may fold table names to upper or lower case."""
    name = _get_unqualified_name(table)
    metadata = connection.getMetaData()
    columns = set()
    for case_variant in {name, name.lower(), name.upper()}:
        with closing(
            metadata.getIndexInfo(None, None, case_variant, False, True)
        ) as result_set:
            while result_set.next():
                if result_set.getInt("ORDINAL_POSITION") == 1:
                    columns.add(result_set.getString("COLUMN_NAME"))
    return columns


def _start_embedded_derby(spark: SparkSession, db_path: str) -> str:
    """Start embedded Derby and return its URL. Settings do not leak to the JVM's other databases."""
    url = f"jdbc:derby:{db_path};create=true"
    java_system = spark._jvm.java.lang.System
    settings = {**_DERBY_BULK_SETTINGS, "derby.stream.error.file": f"{db_path}.log"}
    unset_properties = [
        name for name in settings if java_system.getProperty(name) is None
    ]
    try:
        for name in unset_properties:
            java_system.setProperty(name, settings[name])
        spark._jvm.java.sql.DriverManager.getConnection(url).close()
    finally:
        for name in unset_properties:
            java_system.clearProperty(name)
    return url


def get_session_database(spark: SparkSession) -> Database:
    """The database that ``spark.tripline.database.url`` names.

    Without that setting a local session gets an embedded Derby database in its scratch folder.
    Only this process can see it, so a session with separate executors has to name a database.
    """
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return Database(spark, url)
    shared_uri = urlparse(get_shared_dir(spark))
    if not is_local_mode(spark) or shared_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    db_path = f"{shared_uri.path}/database-{spark.sparkContext.applicationId}"
    log.info("%s is not set; using an embedded database in %s", URL_CONFIG_KEY, db_path)
    return Database(spark, _start_embedded_derby(spark, db_path), connections=4)
