"""Helpers for starting checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripline.session import settings
from tripline.sources import files

_QUERY_START_LOCK = threading.Lock()

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a recursive file stream reader that accepts files of any modification time.

    By default Spark silently skips files more than a week older than the newest it has seen.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="3650000d"
    )


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. ``label`` is stable across replays and unique across queries."""

    number: int
    label: str


BatchHandler = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    State is stored off-heap in RocksDB unless the session configures a state store provider.

    Attributes:
        checkpoint: Directory for progress and state. Reuse it to resume; change it to start over.
        every: Trigger interval, such as ``"5 seconds"``. If unset, the job processes the available
            data and stops.
        start: Starting position of a new job: ``"earliest"``, ``"latest"`` or a record time.
        partitions: Number of state partitions. Defaults to the session's shuffle partitions.
        idle_batches: Whether to run a no-data micro-batch whenever the watermark has advanced.
    """

    checkpoint: str
    every: str | None = None
    start: str | datetime = "earliest"
    partitions: int | None = None
    idle_batches: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.start, datetime) and self.start not in (
            "earliest",
            "latest",
        ):
            raise ValueError(
                f"start must be 'earliest', 'latest' or a time, not {self.start!r}"
            )

    def part(self, name: str) -> StreamRun:
        """Return the config for one query of a multi-query job, with its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def pinned(self, spark: SparkSession, name: str, value: int) -> int:
        """Persist a setting the job's state depends on, and return its value from the first run."""
        directory = f"{self.checkpoint}/{name}"
        if marker := files.any_entry(spark, directory):
            return int(marker.name)
        files.touch(spark, f"{directory}/{value}")
        return value

    def to_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends to a table using Spark's built-in exactly-once file sink."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``, which must be replay-safe."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df,
                MicroBatch(batch_number, f"{query_id[:8]}-{batch_number:010d}"),
            )

        return self._start(
            stream, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        spark = stream.sparkSession
        # A query copies the session config when it starts, so temporary overrides are enough.
        overrides = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = self.idle_batches
        with _QUERY_START_LOCK:
            overrides[_STATE_STORE_CONFIG_KEY] = (
                spark.conf.get(_STATE_STORE_CONFIG_KEY, None) or _ROCKSDB_PROVIDER
            )
            with settings(spark, overrides):
                return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
