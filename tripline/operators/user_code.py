"""Run user-defined models, record generators and combiners on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.operators.merges import anti_join_on_keys
from tripline.schemas import TEXT, LONG, layout, get_column_types
from tripline.session import materialize

Model = Callable[[pd.DataFrame], ArrayLike]
CombineFunction = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]

# Maps an input row to output records. It can yield a single record as a mapping, or a batch as a
# list of mappings, a pandas DataFrame or an Arrow table.
RecordGenerator = Callable[[dict[str, Any]], Iterable[Any]]

RECORDS_PER_BATCH = 4096

# A task reduces its buffer at twice this many rows, and flushes it if this many keys remain.
KEYS_HELD_PER_TASK = 200_000


class UnreadableInputError(Exception):
    """Raised by user code to reject an input as unreadable; the message gives the reason."""

    declines_input = True


def is_unreadable_error(error: Exception) -> bool:
    """Return whether ``error`` is an ``UnreadableInputError``.

    This checks a marker attribute because a task has its own copy of the class, so ``except`` would
    miss the one that user code imports.
    """
    return getattr(error, "declines_input", False)


def score_batches(
    rows: DataFrame, model: Model, feature_cols: Sequence[str], name: str
) -> DataFrame:
    """Add the model's prediction for each row as column ``name``; missing predictions are null.

    The model takes a pandas DataFrame of features and returns one number per row. Only the features
    are serialized to Python, so all input columns are preserved exactly.
    """

    # A pandas UDF would coerce timestamps to nanoseconds and fail on out-of-range values.
    @F.arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        predictions = model(pa.RecordBatch.from_struct_array(batch).to_pandas())
        return pa.array(pd.Series(predictions, dtype="float64"))

    return rows.withColumn(name, predict(F.struct(*feature_cols)))


def _as_records(yielded: Any) -> Iterable[Mapping]:
    if isinstance(yielded, pd.DataFrame):
        yielded = pa.Table.from_pandas(yielded, preserve_index=False)
    if isinstance(yielded, pa.Table | pa.RecordBatch):
        return yielded.to_pylist()
    return [yielded] if isinstance(yielded, Mapping) else yielded


def flat_map_rows(
    rows: DataFrame, keys: Sequence[str], generator: RecordGenerator, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Apply a generator to each row and return the generated records and the unreadable rows.

    ``keys`` must uniquely identify an input row. Each record has the keys, a 0-based ``yield_index``
    and the ``schema`` fields. A row that raises ``UnreadableInputError`` produces no records and is
    reported with its keys and the error message in ``problem``.

    The generator runs eagerly, once, and tasks emit its records in small batches. Any other
    exception it raises fails this call.
    """
    result_schema = layout(
        **get_column_types(rows.select(*keys).schema),
        yield_index=LONG,
        record=schema,
        problem=TEXT,
    )

    def process_row(row: dict[str, Any]) -> Iterator[dict[str, Any]]:
        key = {name: row[name] for name in keys}
        try:
            for index, record in enumerate(
                chain.from_iterable(map(_as_records, generator(row)))
            ):
                yield {**key, "yield_index": index, "record": dict(record)}
        except Exception as error:
            if not is_unreadable_error(error):
                raise
            yield {**key, "problem": str(error)}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            out
            for batch in batches
            for row in batch.to_pylist()
            for out in process_row(row)
        )
        while chunk := list(islice(results, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(result_schema))

    results_df = materialize(rows.mapInArrow(process_partition, result_schema))
    unreadable_df = results_df.where("problem IS NOT NULL").select(*keys, "problem")
    records_df = results_df.where("problem IS NULL").select(
        *keys, "yield_index", "record.*"
    )
    return anti_join_on_keys(records_df, unreadable_df, keys), unreadable_df


def _combine_groups(
    table: pa.Table, keys: list[str], combine_fn: CombineFunction
) -> pa.Table:
    """Reduce a table to one row per key, in order of first appearance.

    Each pass combines adjacent pairs of rows in all groups at once, halving every group.
    """
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    group_rows = indexed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )["_row_list"]
    group_rows = group_rows.combine_chunks()
    row_indices = group_rows.flatten().to_numpy()
    group_ids = pc.list_parent_indices(group_rows).to_numpy()
    values = table.drop_columns(keys).take(row_indices)

    while len(group_ids) > len(group_rows):
        is_right = (
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
        ) % 2 == 1
        right_indices = np.flatnonzero(is_right)
        left = values.take(right_indices - 1).to_pandas(types_mapper=pd.ArrowDtype)
        right = values.take(right_indices).to_pandas(types_mapper=pd.ArrowDtype)
        merged = pa.Table.from_pandas(
            combine_fn(left, right), values.schema, preserve_index=False
        )
        take_indices = np.arange(len(group_ids))
        take_indices[right_indices - 1] = len(group_ids) + np.arange(len(right_indices))
        values = pa.concat_tables([values, merged]).take(take_indices[~is_right])
        row_indices = row_indices[~is_right]
        group_ids = group_ids[~is_right]

    columns = [*table.select(keys).take(row_indices).columns, *values.columns]
    return pa.Table.from_arrays(columns, schema=table.schema).take(
        np.argsort(row_indices)
    )


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], combine_fn: CombineFunction
) -> DataFrame:
    """Reduce the non-key columns to one row per key with an associative, commutative function.

    ``combine_fn(left, right)`` takes two pandas DataFrames of equal length and combines them row by
    row, returning the same columns and types. Each task performs a map-side combine, and memory
    stays bounded on both sides of the shuffle regardless of group size.
    """
    keys = list(keys)
    rows = rows.select(*keys, *(name for name in rows.columns if name not in keys))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * KEYS_HELD_PER_TASK:
                reduced = _combine_groups(
                    pa.Table.from_batches(buffer), keys, combine_fn
                )
                # Keep the last key buffered: in sorted input, more of its rows may follow.
                flush_count = (
                    len(reduced) - 1 if len(reduced) >= KEYS_HELD_PER_TASK else 0
                )
                yield from reduced.slice(0, flush_count).to_batches()
                buffer = reduced.slice(flush_count).to_batches()
        if any(map(len, buffer)):
            yield from _combine_groups(
                pa.Table.from_batches(buffer), keys, combine_fn
            ).to_batches()

    partial_df = rows.mapInArrow(reduce_partition, rows.schema)
    shuffled_df = partial_df.repartition(*keys).sortWithinPartitions(*keys)
    return shuffled_df.mapInArrow(reduce_partition, rows.schema)
