"""Deduplication, top-N selection, ranking and exact percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.joins import join_null_safe
from tripline.operators.running import Order, with_preceding_sum
from tripline.session import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in each map task before the shuffle, so a hot key
    shuffles at most ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key according to ``order_by``, treating null keys as equal.

    Put the most selective key first: the sort compares it by prefix without reading the full row.
    """
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows, with the row number in a leading ``place`` column.

    Each task emits only its local top ``k``, and only the final ``k`` rows are numbered.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))


def with_ranks(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` by descending ``value_col``; null values get null ranks.

    Ranks are computed on the distinct values and joined back, so the input is never sorted by value.
    """
    sum_exprs = {"_rows_above": F.col("_rows"), "_values_above": F.lit(1)}
    cumulative_df = with_preceding_sum(
        _value_counts(df, keys, value_col), keys, [F.desc(value_col)], sum_exprs
    )
    ranks_df = cumulative_df.select(
        *keys,
        value_col,
        (F.col("_rows_above") + 1).alias("rank"),
        (F.col("_values_above") + 1).alias("dense_rank"),
    )
    return join_null_safe(df, materialize(ranks_df), [*keys, value_col], "left")


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float, output_col: str
) -> DataFrame:
    """Return the exact, linearly interpolated percentile for each key with non-null values.

    Spark's ``percentile`` collects all of a group's values in one task. This uses cumulative counts
    to find the two values to interpolate between instead.
    """
    counts_df = _value_counts(df, keys, value_col)
    cumulative_df = with_preceding_sum(
        counts_df, keys, [value_col], {"_below": F.col("_rows")}
    )
    positions_df = df.groupBy(*keys).agg(
        ((F.count(value_col) - 1) * fraction).alias("_position")
    )
    position = F.col("_position")

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("_below") <= index, F.col(value_col)))

    low, high = F.col("_low"), F.col("_high")
    interpolated = low + (position - F.floor(position)) * (high - low)
    return (
        join_null_safe(cumulative_df, positions_df, keys)
        .groupBy(*keys, position)
        .agg(
            value_at(F.floor(position)).alias("_low"),
            value_at(F.ceil(position)).alias("_high"),
        )
        .select(
            *keys, F.when(low == high, low).otherwise(interpolated).alias(output_col)
        )
    )


def with_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float, output_col: str
) -> DataFrame:
    """Add the ``exact_percentile`` of each row's group as ``output_col``."""
    percentiles_df = materialize(
        exact_percentile(df, keys, value_col, fraction, output_col)
    )
    return join_null_safe(df, percentiles_df, keys, "left")
