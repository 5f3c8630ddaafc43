"""Skew-resistant running aggregates, row numbers and lag/lead.

A standard window processes all rows of a key in one task. These operators split the sort order into
*blocks*: one window runs within each block, and a second window over one summary row per block
carries in the aggregate of the preceding blocks.

By default, blocks are range partitions of roughly equal size that Spark determines by sampling, so
they stay balanced for any distribution. This costs an extra shuffle and a materialized copy of the
input. To avoid that, pass as ``block`` a non-null expression that is non-decreasing in the sort
order and has few rows per value, such as ``offset_block``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripline.functions.numbers import safe_add
from tripline.session import estimate_size_bytes, materialize

Order = Sequence[Column | str]
Aggregate = Callable[[Column], Column]

BYTES_PER_BLOCK = 32 * 1024 * 1024


def offset_block(offset_col: str) -> Column:
    """Bucket a log offset column into blocks of 16,384 consecutive offsets."""
    return F.shiftright(offset_col, 14)


def _assign_range_blocks(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Range-partition ``df`` and return it with a ``_block`` ID column, along with the block count.

    The source partition ID breaks ties, so even duplicate rows are spread across blocks. The result
    is materialized because resampling would produce different range boundaries.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_blocks = min(estimate_size_bytes(df) // BYTES_PER_BLOCK, shuffle_partitions)
    num_blocks = max(target_blocks, spark.sparkContext.defaultParallelism)
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        num_blocks, *order_by, "_source"
    ).drop("_source")
    return (
        materialize(partitioned_df.withColumn("_block", F.spark_partition_id())),
        num_blocks,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_preceding_blocks(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Mapping[str, Column],
    agg_fn: Aggregate,
) -> DataFrame:
    """Aggregate the preceding blocks for each block of a group, omitting the group's first block."""
    # This window processes only one row per block.
    cross_block_window = _preceding_rows_frame(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    carry_exprs = {
        f"_carried_{name}": agg_fn(F.col(name)).over(cross_block_window)
        for name in agg_exprs
    }
    return (
        blocked_df.groupBy("_block", *group_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {**carry_exprs, "_earlier_blocks": F.count("*").over(cross_block_window)}
        )
        .filter(F.col("_earlier_blocks") > 0)
        .select("_block", *group_cols, *carry_exprs)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    block: Column | None,
    agg_fn: Aggregate,
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Wrapping the keys in a struct makes null keys match in a regular equi-join, which can then
    # reuse the window's partitioning.
    group_key = {"_key": F.struct(*keys)} if keys else {}
    agg_exprs = {name: agg_fn(value) for name, value in values.items()}
    if block is None:
        blocked_df, num_blocks = _assign_range_blocks(df, [*keys, *order_by])
        blocked_df = blocked_df.withColumns(group_key)
        # Only a block's first key can continue from an earlier block, so the broadcast side has
        # at most one row per block.
        carry_df = F.broadcast(
            _aggregate_preceding_blocks(blocked_df, list(group_key), agg_exprs, agg_fn)
        )
        blocked_df = blocked_df.repartitionById(num_blocks, "_block")
    else:
        blocked_df = df.withColumns({"_block": block, **group_key})
        carry_df = _aggregate_preceding_blocks(
            blocked_df, list(group_key), agg_exprs, agg_fn
        )

    local_window = _preceding_rows_frame(
        Window.partitionBy("_block", *group_key).orderBy(*order_by)
    )
    local_df = blocked_df.withColumns(
        {name: expr.over(local_window) for name, expr in agg_exprs.items()}
    )
    return local_df.join(carry_df, ["_block", *group_key], "left").select(
        *df.columns,
        *(
            combine_fn(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name in values
        ),
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over the key's preceding rows, or 0."""
    return _with_preceding_aggregate(df, keys, order_by, values, block, F.sum, safe_add)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a column per entry in ``values`` with its max over the key's preceding rows, or null."""
    return _with_preceding_aggregate(
        df, keys, order_by, values, block, F.max, F.greatest
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    numbered_df = with_preceding_sum(df, keys, order_by, {output_col: F.lit(1)}, block)
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def with_lag_and_lead(
    df: DataFrame, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of ``value_col`` over the whole table.

    Rows are sorted ascending with nulls last, using ``value_col`` as the tiebreaker.
    """
    order_by = list(dict.fromkeys([*order_by, value_col]))
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    blocked_df, num_blocks = _assign_range_blocks(df, sort_exprs)

    # Structs sort null fields first, so precede each field with an is-null flag to sort them last.
    sort_key = [
        expr for name in order_by for expr in (F.col(name).isNull(), F.col(name))
    ]
    sort_struct = F.struct(*sort_key)
    cross_block_window = Window.orderBy("_block")
    boundaries_df = (
        blocked_df.groupBy("_block")
        .agg(
            F.min(sort_struct)[value_col].alias("_first"),
            F.max(sort_struct)[value_col].alias("_last"),
        )
        .select(
            "_block",
            F.lag("_last").over(cross_block_window).alias("_before"),
            F.lead("_first").over(cross_block_window).alias("_after"),
        )
    )

    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    local_window = Window.partitionBy("_block").orderBy(*sort_exprs)
    value_struct = F.struct(value_col)
    local_df = blocked_df.repartitionById(num_blocks, "_block").withColumns(
        {
            "_left": F.lag(value_struct).over(local_window),
            "_right": F.lead(value_struct).over(local_window),
        }
    )

    def get_adjacent_value(local_col: str, boundary_col: str) -> Column:
        return F.when(F.col(local_col).isNull(), F.col(boundary_col)).otherwise(
            F.col(local_col)[value_col]
        )

    # The boundaries are safe to broadcast: there is only one row per block.
    return local_df.join(F.broadcast(boundaries_df), "_block", "left").select(
        *df.columns,
        get_adjacent_value("_left", "_before").alias("previous"),
        get_adjacent_value("_right", "_after").alias("next"),
    )
