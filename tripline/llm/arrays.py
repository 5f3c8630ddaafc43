"""Column expressions for processing arrays within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling (Hillis-Steele).

    This is O(n log n), whereas appending to an accumulator array would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(values, lambda acc, x: acc + x)


def running_max(values: Column) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _prefix_scan(values, F.greatest)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span, with offsets in code points.

    The text is split once because ``substring`` would rescan it from the start for every span.
    """

    def extract_spans(chars: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, span["start"] + 1, span["end"] - span["start"])
            )

        return F.transform(spans, extract_span)

    return let(F.split(text, ""), extract_spans)
