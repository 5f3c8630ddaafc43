"""Type 2 slowly changing dimensions (SCD2) built from periodic snapshots.

A history has one row per version with ``valid_from`` and ``valid_to`` (null if current). Both
``apply_scd2_*`` functions take the current versions and any number of snapshots. They return those
versions, closed if superseded, plus the new ones, as if the snapshots had been applied in order.

A key missing from a snapshot keeps its current version. Snapshots are deduplicated before any
window function, so each key contributes at most one row per snapshot to its partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import timestamp_literal
from tripline.operators.joins import broadcast_if_small
from tripline.operators.ranking import deduplicate


def split_latest_snapshot(
    snapshots: DataFrame, snapshot_time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into the earlier snapshots and the latest snapshot."""
    latest_time = snapshots.agg(F.max(snapshot_time_col)).first()[0]
    if latest_time is None:
        return snapshots, snapshots
    is_latest = F.col(snapshot_time_col) == timestamp_literal(latest_time)
    return snapshots.filter(~is_latest), snapshots.filter(is_latest)


def _union_with_newer_snapshots(
    current: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_time_col: str,
) -> DataFrame:
    """Union each key's current version with its deduplicated rows from later snapshots."""
    value_cols = [
        name for name in snapshots.columns if name not in (*keys, snapshot_time_col)
    ]
    incoming = deduplicate(
        snapshots, [*keys, snapshot_time_col], [F.desc(name) for name in value_cols]
    )
    stored = current.drop("valid_to").withColumn("_stored", F.lit(True))
    combined = stored.unionByName(incoming.withColumn("_stored", F.lit(False)))
    stored_time = F.max(F.when(F.col("_stored"), F.col(snapshot_time_col))).over(
        Window.partitionBy(*keys)
    )
    is_newer = F.coalesce(F.col(snapshot_time_col) > stored_time, F.lit(True))
    return combined.withColumn("_live", F.col("_stored") | is_newer).filter("_live")


def _build_validity_intervals(
    df: DataFrame, keys: Sequence[str], is_version_start: Column
) -> DataFrame:
    """Keep the rows that start a version and set ``valid_to`` to the next version's start."""
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return (
        df.withColumn("_opens", is_version_start)
        .filter("_opens")
        .withColumn("valid_to", valid_to)
    )


def apply_scd2_by_columns(
    current: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Start a new version at the snapshot time whenever a tracked column changes (null-safe)."""
    incoming = snapshots.withColumnRenamed(snapshot_time_col, "valid_from")
    combined = _union_with_newer_snapshots(current, incoming, keys, "valid_from")
    tracked_values = F.struct(*tracked_cols)
    previous_values = F.lag(tracked_values).over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return _build_validity_intervals(
        combined, keys, ~tracked_values.eqNullSafe(previous_values)
    ).select(*current.columns)


def apply_scd2_by_timestamp(
    current: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_time_col: str,
    modified_time_col: str,
) -> DataFrame:
    """Start a new version at the modification time whenever that timestamp increases.

    Rows with an equal, earlier or null modification time are ignored. The history retains
    ``snapshot_time_col`` to record which snapshot introduced each version.
    """
    incoming = snapshots.filter(F.col(modified_time_col).isNotNull())
    combined = _union_with_newer_snapshots(
        current,
        incoming.withColumnRenamed(modified_time_col, "valid_from"),
        keys,
        snapshot_time_col,
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(snapshot_time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.coalesce(
        F.col("valid_from") > F.max("valid_from").over(preceding_window), F.lit(True)
    )
    return _build_validity_intervals(combined, keys, is_newer).select(*current.columns)


def enrich_as_of(
    facts: DataFrame,
    history: DataFrame,
    on: str,
    key: str,
    time_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Point-in-time variant of ``joins.enrich``: use the version valid at each fact's timestamp.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. The added columns are null if no
    version matches or the fact's key or timestamp is null. Each fact is compared only with the
    versions of its own key.
    """
    aliases = {
        "_version_key": key,
        "_version_from": "valid_from",
        "_version_to": "valid_to",
    }
    versions = broadcast_if_small(history).select(
        *(F.col(source).alias(name) for name, source in {**aliases, **columns}.items())
    )
    keys_match = F.col(on) == F.col("_version_key")
    event_time = F.col(time_col)
    not_expired = F.col("_version_to").isNull() | (event_time < F.col("_version_to"))
    join_condition = keys_match & (event_time >= F.col("_version_from")) & not_expired
    return facts.join(versions, join_condition, "left").drop(*aliases)
