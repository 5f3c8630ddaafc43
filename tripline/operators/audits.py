"""Whole-table audits: profiles, differences, overlaps, gaps and freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.times import epoch_micros, micros, time_literal
from tripline.operators.running import offset_block, with_earlier_max
from tripline.operators.shaping import value_spine


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column: how much of it is filled, distinct, blank or constant. All exact.

    The table is scanned once. Cells are stacked into one slot per data type, so values keep their
    type and repeats collapse before the shuffle.
    """
    slots = {
        kind: f"_slot{n}"
        for n, kind in enumerate(dict.fromkeys(t for _, t in rows.dtypes))
    }

    def cell(index: int, name: str, kind: str) -> str:
        values = [
            f"`{name}`" if slot == kind else f"CAST(NULL AS {slot})" for slot in slots
        ]
        return ", ".join([str(index), *values])

    cells = ", ".join(cell(index, *column) for index, column in enumerate(rows.dtypes))
    stacked = rows.selectExpr(
        f"stack({len(rows.columns)}, {cells}) AS (_column, {', '.join(slots.values())})"
    )
    is_filled = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
    is_blank = F.trim(slots["string"]) == "" if "string" in slots else F.lit(False)
    figures = (
        stacked.groupBy(*stacked.columns)
        .count()
        .groupBy(F.lit(rows.columns)[F.col("_column")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_filled, F.col("count"))).alias("filled"),
            F.count_if(is_filled).alias("distinct_values"),
            F.sum(F.when(is_blank, F.col("count"))).alias("empty_strings"),
        )
    )
    columns = value_spine(rows.sparkSession, rows.columns, "column_name")
    return (
        columns.join(figures, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "row_count",
            "filled",
            F.try_divide("filled", "row_count").alias("filled_share"),
            "distinct_values",
            "empty_strings",
            (F.col("filled") > 0).alias("has_value"),
            (F.col("distinct_values") == 1).alias("is_constant"),
        )
    )


def table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables hold a different number of times, nulls equal.

    ``side`` is ``added`` if ``after`` has more of them and ``removed`` otherwise; ``copies`` is the
    difference. Equal tables give no rows.
    """
    signed = before.withColumn("_change", F.lit(-1)).unionByName(
        after.withColumn("_change", F.lit(1))
    )
    change = F.col("_change")
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum(change).alias("_change"))
        .filter(change != 0)
        .select(
            *before.columns,
            F.when(change > 0, "added").otherwise("removed").alias("side"),
            F.abs(change).alias("copies"),
        )
    )


def overlaps(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, row_id: str
) -> DataFrame:
    """Time ranges that start before ``busy_until``, the latest end among the key's earlier ones.

    Ranges that only touch do not overlap, and open ranges are ignored.
    """
    closed = rows.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
    marked = with_earlier_max(closed, keys, [start, row_id], {"busy_until": F.col(end)})
    return marked.filter(F.col(start) < F.col("busy_until"))


def sequence_gaps(
    rows: DataFrame, keys: Sequence[str], number: str, step: int = 1
) -> DataFrame:
    """Rows whose whole ``number`` is not ``step`` above ``previous``, the one before it."""
    own = F.col(number)
    marked = with_earlier_max(
        rows, keys, [number], {"previous": own}, offset_block(number)
    )
    return marked.filter(own - F.col("previous") != step)


def freshness(
    rows: DataFrame,
    time: str,
    checked_at: Sequence[datetime],
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """The age of the ``newest`` row at each given time, as pass, warn or error.

    A table without any time is in error.
    """
    moments = F.array(*(time_literal(moment) for moment in checked_at))
    ages = rows.agg(F.max(time).alias("newest")).select(
        F.explode(moments).alias("checked_at"), "*"
    )
    age = epoch_micros(F.col("checked_at")) - epoch_micros(F.col("newest"))
    status = F.when(age <= micros(warn_after), "pass").when(
        age <= micros(error_after), "warn"
    )
    return ages.withColumns(
        {
            "age_hours": age / micros(timedelta(hours=1)),
            "status": status.otherwise("error"),
        }
    )
