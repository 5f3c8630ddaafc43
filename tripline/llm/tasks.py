"""Helpers for running Python functions over Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripline.session import estimate_size_bytes

Built = TypeVar("Built")

CHUNK_SIZE = 1 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def shuffle_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Choose a partition count by data size, from one per core up to the session's shuffle setting.

    An explicit count stops Spark from coalescing small partitions that are expensive to process.
    """
    spark = df.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(estimate_size_bytes(df) // bytes_per_task, max_partitions)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges that each total under ``limit``, excluding their first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(sizes)] if len(sizes) else [])


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``CHUNK_SIZE`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_ranges_by_size(
            length_fn(values).fill_null(0).to_numpy(), CHUNK_SIZE
        ):
            yield batch.slice(start, stop - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``column`` with the columns in ``output_ddl``, computed by ``func`` in chunks."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, column):
            arrays = [*chunk.drop_columns([column]).columns, *func(chunk[column])]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return df.mapInArrow(map_batches, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
