"""Declarative data quality checks. A check selects its failing rows and passes if there are none.

Checks are plain values that reference tables by name, so they can be declared alongside the job
that builds those tables. Except in ``NotNull``, a null value does not cause a row to fail.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import enrich, find_unmatched_rows
from tripline.operators.shaping import explode_matching_conditions, union_all

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class ChecksFailed(RuntimeError):
    """Raised when checks fail. ``failures`` maps each failed check to its failing row count."""

    def __init__(self, failures: Mapping[str, int]) -> None:
        summary = ", ".join(f"{name} ({count})" for name, count in failures.items())
        super().__init__(f"failed data tests: {summary}")
        self.failures = dict(failures)


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a named data quality check on one table."""

    name: str
    table: str

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return the rows that fail the check."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def offenders(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    column: str

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column contains only the listed values or, with ``negate``, none of them."""

    column: str
    values: tuple[object, ...]
    negate: bool = False

    def broken(self) -> Column:
        is_listed = F.col(self.column).isin(*self.values)
        return is_listed if self.negate else ~is_listed


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that the column is within the inclusive bounds. Either bound may be omitted."""

    column: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = F.col(self.column)
        return (value < F.lit(self.low)) | (value > F.lit(self.high))


@dataclass(frozen=True)
class ExpressionCheck(RowCheck):
    """Check that a SQL condition, such as ``total_amount >= fare_amount``, is never false."""

    condition: str

    def broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the columns form a unique key. Each duplicated key counts as one failure."""

    columns: tuple[str, ...]

    def offenders(self, tables: Tables) -> DataFrame:
        keyed_rows = tables[self.table].dropna(how="all", subset=self.columns)
        return (
            keyed_rows.groupBy(*self.columns)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )


@dataclass(frozen=True)
class ForeignKey(Check):
    """Check referential integrity: every non-null value must be a key of the parent table."""

    column: str
    parent: str
    key: str

    def offenders(self, tables: Tables) -> DataFrame:
        return find_unmatched_rows(
            tables[self.table], self.column, tables[self.parent], self.key
        )


@dataclass(frozen=True)
class AggregateCheck(Check):
    """Check that a SQL condition on table-level aggregates is true.

    For example ``count(*) > 0``, ``count(zone) >= 0.95 * count(*)`` or ``min(fare) < max(fare)``.
    """

    condition: str

    def offenders(self, tables: Tables) -> DataFrame:
        result = tables[self.table].agg(F.expr(self.condition).alias("holds"))
        return result.filter("holds IS NOT TRUE")


@dataclass(frozen=True)
class AggregateComparison(Check):
    """Compare the same aggregate across two tables, using ``relation`` as the SQL operator."""

    other: str
    relation: str = "="
    aggregate: str = "count(*)"

    def offenders(self, tables: Tables) -> DataFrame:
        other_value = tables[self.other].agg(F.expr(self.aggregate)).scalar()
        aggregate_df = tables[self.table].agg(F.expr(self.aggregate).alias("own"))
        return aggregate_df.withColumn("other", other_value).filter(
            f"(own {self.relation} other) IS NOT TRUE"
        )


def _count_failures_single_scan(
    df: DataFrame, checks: Sequence[Check], tables: Tables
) -> DataFrame:
    results = []
    for check in checks:
        if isinstance(check, ForeignKey):
            parent_keys = tables[check.parent].select(check.key).distinct()
            match_col = f"_key{len(results)}"
            df = enrich(
                df, parent_keys, check.column, check.key, {match_col: check.key}
            )
            failures = F.count_if(
                F.col(check.column).isNotNull() & F.col(match_col).isNull()
            )
        elif isinstance(check, AggregateCheck):
            failures = F.expr(f"bigint(({check.condition}) IS NOT TRUE)")
        else:
            failures = F.count_if(check.broken())
        results.append(
            F.struct(F.lit(check.name).alias("test_name"), failures.alias("failures"))
        )
    return df.agg(F.array(*results).alias("all")).select(F.inline("all"))


def build_check_report(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with ``test_name``, ``failures`` and ``status`` (pass or fail).

    All checks on a table share a single scan, except for ``Unique`` and ``AggregateComparison``.
    """
    checks_by_table: dict[str, list[Check]] = defaultdict(list)
    count_dfs = []
    for check in checks:
        if isinstance(check, RowCheck | ForeignKey | AggregateCheck):
            checks_by_table[check.table].append(check)
        else:
            count_dfs.append(
                check.offenders(tables).agg(
                    F.lit(check.name).alias("test_name"), F.count("*").alias("failures")
                )
            )
    count_dfs += [
        _count_failures_single_scan(tables[name], table_checks, tables)
        for name, table_checks in checks_by_table.items()
    ]
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return union_all(count_dfs).withColumn("status", status)


def log_and_collect_failures(report: DataFrame) -> dict[str, int]:
    """Log a ``build_check_report`` result and return the failure count of each failed check."""
    failure_counts = {row.test_name: row.failures for row in report.collect()}
    for name, count in failure_counts.items():
        log.log(
            logging.WARNING if count else logging.INFO, "%s: %d failures", name, count
        )
    return {name: count for name, count in failure_counts.items() if count}


def run_checks(
    checks: Sequence[Check], tables: Tables, stop_on_failure: bool = True
) -> None:
    """Run and log the checks. With ``stop_on_failure``, a failure raises ``ChecksFailed``."""
    failures = log_and_collect_failures(build_check_report(checks, tables))
    if failures and stop_on_failure:
        raise ChecksFailed(failures)


def find_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and violated check, with the check's name in ``rule_name``."""
    return explode_matching_conditions(
        df, {check.name: check.broken() for check in checks}, "rule_name"
    )
