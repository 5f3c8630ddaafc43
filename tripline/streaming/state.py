"""Table-backed state that batch handlers persist between micro-batches.

Spark's state store processes each key in a single task. Where a hot key can skew the load, the
handlers in this package process whole batches with ``operators.running`` and store their state
here instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripline.operators.shaping import empty_dataframe
from tripline.sources import files
from tripline.sources.tables import store

_BATCH_MARKER_PREFIX = "_after_batch_"


@dataclass(frozen=True)
class RotatingStateStore:
    """A state store that rotates snapshots through ``copies`` directories.

    Each batch reads one snapshot and overwrites the next, so its initial state is still available
    if the batch is replayed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    copies: int = 2

    def before(self, batch_number: float) -> DataFrame:
        """Return the latest state saved before the batch, or an empty DataFrame if there is none."""
        previous_slots = [
            slot for number, slot in self._saved().items() if number < batch_number
        ]
        if not previous_slots:
            return empty_dataframe(self.spark, self.schema)
        snapshot_dir = files.escape_glob(f"{self.path}/{previous_slots[-1]}")
        return self.spark.read.schema(self.schema).parquet(snapshot_dir)

    def latest(self) -> DataFrame:
        """Return the most recently saved state."""
        return self.before(math.inf)

    def was_saved_by(self, batch_number: int) -> bool:
        """Return whether the batch has already saved its state, meaning this is a replay."""
        return batch_number in self._saved()

    def save(self, df: DataFrame, batch_number: int) -> DataFrame:
        """Save the batch's resulting state and return the stored snapshot."""
        previous_slots = [
            slot for number, slot in self._saved().items() if number < batch_number
        ]
        free_slots = [
            slot for slot in map(str, range(self.copies)) if slot not in previous_slots
        ]
        snapshot_dir = f"{self.path}/{[*free_slots, *previous_slots][0]}"
        snapshot_df = store(df, snapshot_dir)
        files.touch(self.spark, f"{snapshot_dir}/{_BATCH_MARKER_PREFIX}{batch_number}")
        return snapshot_df

    def _saved(self) -> dict[int, str]:
        """Map batch numbers to the directory names of committed snapshots, oldest first."""
        slots_by_batch = {
            int(entry.name.removeprefix(_BATCH_MARKER_PREFIX)): snapshot_dir.name
            for snapshot_dir in files.list_folder(self.spark, self.path)
            for entry in files.list_folder(self.spark, snapshot_dir.path, markers=True)
            if entry.name.startswith(_BATCH_MARKER_PREFIX)
        }
        return dict(sorted(slots_by_batch.items()))
