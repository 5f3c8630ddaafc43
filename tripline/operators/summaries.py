"""Histograms, pivot counts, approximate distinct counts and exact monetary sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.schemas import MONEY

# A theta sketch retains the 2**14 smallest hashes (128 KB). At higher cardinalities, its standard
# error is below 1%.
SKETCH_BITS = 14

_NARROW_MONEY = "decimal(8,3)"
_NARROW_LIMIT = 100_000


def histogram(
    df: DataFrame, value_col: str, low: float, high: float, num_bins: int
) -> DataFrame:
    """Count rows in equal-width bins numbered from 1.

    Empty bins are included, and values equal to ``high`` fall into the last bin.
    """
    value = F.col(value_col)
    bin_width = (high - low) / num_bins

    def bin_edge(index: Column) -> Column:
        return low + bin_width * index

    # Rounding can put the estimate off by one near a bin edge, so correct it against the edges.
    estimate = F.floor((value - low) / bin_width)
    index = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    binned_df = df.filter(value.between(low, high)).select(
        F.least(index + 1, F.lit(num_bins)).alias("id"), F.lit(1).alias("rows")
    )
    all_bins_df = df.sparkSession.range(1, num_bins + 1, numPartitions=1).withColumn(
        "rows", F.lit(0)
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(F.col("id").cast("int").alias("bin_no"))
        .agg(F.sum("rows").alias("rows"))
        .select(
            "bin_no",
            bin_edge(F.col("bin_no") - 1).alias("bin_low"),
            bin_edge(F.col("bin_no")).alias("bin_high"),
            "rows",
        )
    )


def pivot_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    pivot_col: str,
    values: Sequence,
    prefix: str,
) -> DataFrame:
    """Pivot row counts into one column per value, plus ``<prefix>other`` for unlisted or null ones.

    Conditional aggregation needs one shuffle where ``pivot`` needs two, and produces no null counts.
    """
    category = F.col(pivot_col)
    return df.groupBy(*keys).agg(
        *(F.count_if(category == value).alias(f"{prefix}{value}") for value in values),
        F.count_if(category.isNull() | ~category.isin(*values)).alias(f"{prefix}other"),
    )


def approx_distinct_rollup(
    df: DataFrame, keys: Sequence[str], rollup_col: str, item: Column
) -> DataFrame:
    """Count non-null ``items`` and estimate ``distinct_items`` per key and ``rollup_col`` value.

    Each key also gets a subtotal row with a null ``rollup_col``, computed by merging sketches rather
    than rescanning the input. The estimate is independent of row order and duplicates.
    """
    sketches_df = df.groupBy(*keys, rollup_col).agg(
        F.count(item).alias("items"),
        F.theta_sketch_agg(item, SKETCH_BITS).alias("_sketch"),
    )
    merged_sketch = F.theta_union_agg("_sketch", SKETCH_BITS)
    return (
        sketches_df.withColumn(
            rollup_col, F.explode(F.array(F.col(rollup_col), F.lit(None)))
        )
        .groupBy(*keys, rollup_col)
        .agg(
            F.sum("items").alias("items"),
            F.theta_sketch_estimate(merged_sketch).alias("distinct_items"),
        )
    )


def sum_money_columns(
    df: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    additive_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute the exact sum of each ``MONEY`` column per key, along with other additive aggregates.

    Spark sums decimals of up to eight digits as primitive integers, and wider ones as objects at
    twice the cost, so amounts are downcast first. The rare rows that overflow the narrow type are
    grouped by their amounts and added to the totals in a small second aggregation.
    """
    limit = F.lit(_NARROW_LIMIT).cast(MONEY)
    amounts = [F.col(name) for name in amount_cols]
    zero = F.lit(0).cast(MONEY)
    has_overflow = (F.greatest(zero, *amounts) >= limit) | (
        F.least(zero, *amounts) <= -limit
    )
    partial_df = df.groupBy(
        *keys, F.when(has_overflow, F.array(*amounts)).alias("_wide")
    ).agg(
        F.count("*").alias("_rows"),
        *(
            F.sum(F.col(name).try_cast(_NARROW_MONEY)).alias(name)
            for name in amount_cols
        ),
        *(expr.alias(name) for name, expr in additive_aggs.items()),
    )
    subtotals = {
        **{
            n: F.coalesce(n, F.col("_wide")[i] * F.col("_rows"))
            for i, n in enumerate(amount_cols)
        },
        **{name: F.col(name) for name in additive_aggs},
    }
    return partial_df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in subtotals.items())
    )
