"""Topics of keyed records, backed by Kafka or a directory of Parquet files.

Both backends return records with ``RECORDS_SCHEMA``. A DataFrame to be published must have
``msg_key`` and ``msg_value`` columns and may have a ``headers`` map.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from tripline.functions.times import timestamp_literal, to_utc_ntz
from tripline.schemas import MESSAGES_SCHEMA, TEXT, LONG, layout, get_column_types
from tripline.sources import files
from tripline.streaming.runs import MicroBatch, StreamRun, create_file_stream_reader
from tripline.streaming.sinks import AppendTable

RECORDS_SCHEMA = layout(
    **get_column_types(MESSAGES_SCHEMA), headers=MapType(TEXT, TEXT)
)

# The lower 33 bits of monotonically_increasing_id() hold the row number within a task.
_OFFSETS_PER_PUBLISH = 1 << 33


def _build_records_schema(payload_type: DataType) -> StructType:
    return layout(
        **get_column_types(RECORDS_SCHEMA)
        | {"msg_key": payload_type, "msg_value": payload_type}
    )


class Topic(Protocol):
    """A log of records. ``payload_type`` is the key and value type: string or binary."""

    spark: SparkSession

    def limits_batches(self) -> bool:
        """Return whether micro-batches are rate limited and may omit some available records."""

    def stream(self, run_config: StreamRun, payload_type: DataType = TEXT) -> DataFrame:
        """Read the topic as a stream, starting at ``run_config.start``."""

    def read(self, payload_type: DataType = TEXT) -> DataFrame:
        """Read the topic's current records as a static DataFrame."""

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        """Publish a static DataFrame of messages or the output of one micro-batch."""


def read_stream_without_rate_limit(source: Topic, run_config: StreamRun) -> DataFrame:
    """Read a stream for a watermarked job, with each micro-batch taking all available records.

    Rate-limited sources are rejected: one partition could run ahead of the others and advance the
    watermark, causing on-time records to be dropped as late.
    """
    if source.limits_batches():
        raise ValueError(
            "a job with a watermark cannot limit its batches; it would lose records"
        )
    return source.stream(run_config)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet log, which may be shared with other topics.

    Each micro-batch is published exactly once. Forwarded records keep their partition, offset and
    time; new records get offsets higher than any assigned before. A topic supports one publisher at
    a time, and publishing does not slow down as the log grows.
    """

    spark: SparkSession
    path: str
    name: str
    files_per_batch: int | None = None

    def limits_batches(self) -> bool:
        return bool(self.files_per_batch)

    def stream(self, run_config: StreamRun, payload_type: DataType = TEXT) -> DataFrame:
        reader = create_file_stream_reader(
            self.spark, _build_records_schema(payload_type)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can be a single file or a directory that does not exist yet.
        parent, separator, basename = files.escape_glob(
            self.path.rstrip("/")
        ).rpartition("/")
        records = reader.parquet(f"{parent}{separator}{{{basename}}}").filter(
            F.col("topic") == self.name
        )
        if isinstance(run_config.start, datetime):
            return records.filter(
                F.col("record_time") >= timestamp_literal(run_config.start)
            )
        return (
            self._after_first_start(records, run_config)
            if run_config.start == "latest"
            else records
        )

    def read(self, payload_type: DataType = TEXT) -> DataFrame:
        return self._log(payload_type).read().filter(F.col("topic") == self.name)

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        label = f"{self.name}-{batch.label if batch else uuid.uuid4().hex}"
        defaults = {
            "partition_id": F.spark_partition_id().cast("bigint"),
            "record_time": timestamp_literal(datetime.now(UTC)),
        }
        if "msg_offset" not in messages.columns:
            task_row_index = F.monotonically_increasing_id() % _OFFSETS_PER_PUBLISH
            defaults["msg_offset"] = task_row_index + self._reserve_offsets()
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        records = messages.withColumns({"topic": F.lit(self.name), **missing_cols})
        log_table = self._log(messages.schema["msg_value"].dataType)
        log_table.append(records.to(log_table.schema), label)

    def _reserve_offsets(self) -> int:
        """Reserve an offset range and return its start, first recording its end in a small file.

        The log is scanned for its maximum offset only if that file is missing or truncated.
        """
        offset_file = f"{self.path}/_next_offset-{self.name}"
        content = (
            files.read_text(self.spark, offset_file)
            if files.exists(self.spark, offset_file)
            else ""
        )
        if content.endswith("\n"):
            base_offset = int(content)
        elif files.any_entry(self.spark, self.path):
            base_offset = self.read().agg(F.max("msg_offset") + 1).first()[0] or 0
        else:
            base_offset = 0
        files.write_text(
            self.spark, offset_file, f"{base_offset + _OFFSETS_PER_PUBLISH}\n"
        )
        return base_offset

    def _log(self, payload_type: DataType) -> AppendTable:
        return AppendTable(self.spark, self.path, _build_records_schema(payload_type))

    def _after_first_start(
        self, records: DataFrame, run_config: StreamRun
    ) -> DataFrame:
        """Skip records that existed when the job first started; restarts reuse the same offsets."""
        path = f"{run_config.checkpoint}/start-{self.name}"
        offsets_table = AppendTable(
            self.spark, path, layout(partition_id=LONG, _end=LONG)
        )
        latest_offsets = (
            self.read().groupBy("partition_id").agg(F.max("msg_offset").alias("_end"))
        )
        offsets_table.append(latest_offsets, "offsets")
        joined_df = records.join(offsets_table.read(), "partition_id", "left")
        return joined_df.filter("_end IS NULL OR msg_offset > _end").select(
            *records.columns
        )


def from_kafka_records(records: DataFrame, payload_type: DataType = TEXT) -> DataFrame:
    """Convert Kafka source rows to ``RECORDS_SCHEMA``, reading the schema version from a header."""
    reversed_headers = F.reverse("headers")
    header_keys = F.array_distinct(reversed_headers["key"])
    header_values = F.transform(
        header_keys,
        lambda key: F.filter(reversed_headers, lambda header: header["key"] == key)[0][
            "value"
        ],
    )
    headers = F.map_from_arrays(header_keys, header_values.cast("array<string>"))
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("record_time"),
        F.col("key").cast(payload_type).alias("msg_key"),
        F.col("value").cast(payload_type).alias("msg_value"),
        headers["schema_version"].try_cast("bigint").alias("schema_version"),
        headers.alias("headers"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    columns = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if "headers" in messages.columns:
        entries = F.map_entries("headers").cast(
            "array<struct<key: string, value: binary>>"
        )
        columns.append(entries.alias("headers"))
    return messages.select(*columns)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def limits_batches(self) -> bool:
        return "maxoffsetspertrigger" in map(str.lower, self.options)

    def start_options(self, start: str | datetime) -> dict[str, str]:
        """Return the source options that make a new query begin at ``start``."""
        if not isinstance(start, datetime):
            return {"startingOffsets": start}
        millis = round(start.replace(tzinfo=start.tzinfo or UTC).timestamp() * 1000)
        return {
            "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def stream(self, run_config: StreamRun, payload_type: DataType = TEXT) -> DataFrame:
        options = self._source_options() | self.start_options(run_config.start)
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **options), payload_type
        )

    def read(self, payload_type: DataType = TEXT) -> DataFrame:
        records = self.spark.read.load(format="kafka", **self._source_options())
        return from_kafka_records(records, payload_type)

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _source_options(self) -> dict[str, str]:
        return {**self._connection(), "subscribe": self.name, "includeHeaders": "true"}
