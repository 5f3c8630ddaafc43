"""Strategies for merging a batch into an existing table. See ``sources.tables`` for persistence."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import join_null_safe
from tripline.session import cached

log = logging.getLogger(__name__)


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``other``, deduplicating its keys before the join."""
    return join_null_safe(df, other.select(*keys).distinct(), keys, "left_anti")


def delete_insert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all stored rows for each key in the batch. With unique batch keys this is an upsert.

    Columns present on only one side are kept, and are null for the other side's rows.
    """
    return anti_join_on_keys(stored, batch, keys).unionByName(
        batch, allowMissingColumns=True
    )


@contextmanager
def unseen_rows(
    batch: DataFrame, stored: DataFrame, key: str, delivery: Column
) -> Iterator[DataFrame]:
    """Yield the rows that sequential insert-only merges of the batch's deliveries would add.

    For each key not in ``stored``, these are all its rows from the earliest delivery containing it.
    ``delivery`` is a positive sequence number that orders the deliveries.

    Only keys are shuffled to detect redeliveries. The redelivered keys are counted and stay cached
    until the context exits. If there are few, Spark broadcasts them and does not shuffle the batch.
    """
    key_deliveries = batch.select(key, delivery.alias("_delivery")).unionByName(
        stored.select(key, F.lit(0).alias("_delivery"))
    )
    redelivered_keys = (
        key_deliveries.groupBy(F.col(key).alias("_key"))
        .agg(F.min("_delivery").alias("_first"), F.max("_delivery").alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .drop("_last")
    )
    is_redelivery = F.col(key).eqNullSafe(F.col("_key")) & (delivery > F.col("_first"))
    with cached(redelivered_keys):
        log.info("%d keys were delivered again", redelivered_keys.count())
        yield batch.join(redelivered_keys, is_redelivery, "left_anti")
