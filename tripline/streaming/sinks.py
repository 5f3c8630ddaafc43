"""Idempotent sinks that are unaffected by micro-batch replays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripline.operators.shaping import empty_dataframe
from tripline.sources import files
from tripline.sources.tables import ParquetTable
from tripline.streaming.runs import await_queries


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table that writes each labelled batch exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, label: str) -> None:
        """Write the rows to the ``label`` subdirectory, unless it is already committed."""
        batch_dir = f"{self.path}/{label}"
        if files.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            # Upstream stateful operators commit their state only when their output is consumed.
            df.write.format("noop").save(mode="overwrite")
        else:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(batch_dir, mode="overwrite")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(files.escape_glob(self.path))


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it maintains."""

    query: StreamingQuery
    table: ParquetTable | AppendTable

    def when_finished(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        await_queries(self.query)
        return self.table.read()
