from datetime import timedelta

import pytest

from tests.builders import NOON
from tests.support import as_multiset, get_executed_plan, make_df
from tripline.operators import checks
from tripline.operators.audits import check_freshness, find_sequence_gaps, diff_tables

# Maps each check to its expected violation count on the ``tables`` fixture.
EXPECTED_VIOLATIONS = {
    checks.NotNull("filled_code", "rows", "code"): 1,
    checks.NotNull("filled_id", "rows", "id"): 0,
    checks.AcceptedValues("listed", "rows", "code", (1,)): 1,
    checks.AcceptedValues("unlisted", "rows", "code", (1,), negate=True): 2,
    checks.InRange("at_least", "rows", "code", low=1): 0,
    checks.InRange("within", "rows", "code", low=2, high=8): 3,
    checks.ExpressionCheck("ordered", "rows", "code <= id"): 1,
    checks.Unique("unique_code", "rows", ("code",)): 1,
    checks.Unique("unique_pair", "rows", ("id", "code")): 0,
    checks.ForeignKey("known_code", "rows", "code", "codes", "code"): 1,
    checks.ForeignKey("used_code", "codes", "code", "rows", "code"): 0,
    checks.AggregateCheck("has_rows", "rows", "count(*) > 0"): 0,
    checks.AggregateCheck("undecided", "rows", "max(id) > NULL"): 1,
    checks.AggregateComparison("equal_rows", "codes", "rows"): 1,
    checks.AggregateComparison(
        "fewer_codes", "codes", "rows", "<", "count(DISTINCT code)"
    ): 0,
}


@pytest.fixture
def tables(spark):
    return {
        "rows": make_df(spark, "id int, code int", [(1, 1), (2, 1), (3, 9), (4, None)]),
        "codes": make_df(spark, "code int", [(1,), (None,)]),
    }


def test_report_counts_violations_per_check(tables):
    assert as_multiset(
        checks.build_check_report(list(EXPECTED_VIOLATIONS), tables)
    ) == as_multiset(
        (check.name, count, "fail" if count else "pass")
        for check, count in EXPECTED_VIOLATIONS.items()
    )
    assert {
        check: check.offenders(tables).count() for check in EXPECTED_VIOLATIONS
    } == EXPECTED_VIOLATIONS


def test_row_checks_share_one_scan(tables):
    row_checks = [
        check for check in EXPECTED_VIOLATIONS if isinstance(check, checks.RowCheck)
    ]
    assert (
        get_executed_plan(checks.build_check_report(row_checks, tables)).count("Scan")
        == 1
    )


def test_error_lists_failed_checks(tables):
    with pytest.raises(checks.ChecksFailed) as exc_info:
        checks.run_checks(list(EXPECTED_VIOLATIONS)[:2], tables)
    assert exc_info.value.failures == {"filled_code": 1}


def test_table_diff_counts_duplicate_rows(spark):
    before_df = make_df(
        spark, "items array<int>", [(None,), (None,), ([1, 2],), ([3],)]
    )
    after_df = make_df(spark, "items array<int>", [([],), ([2, 1],), ([3],)])
    assert diff_tables(before_df, after_df).orderBy("items").collect() == [
        (None, "removed", 2),
        ([], "added", 1),
        ([1, 2], "removed", 1),
        ([2, 1], "added", 1),
    ]


def test_finds_sequence_gaps_across_blocks(spark):
    numbers = [16_383, 16_384, 16_386, 2**40]
    df = make_df(
        spark, "key int, number bigint", [(None, number) for number in numbers]
    )
    gaps_df = find_sequence_gaps(df, ["key"], "number")
    assert as_multiset(gaps_df) == as_multiset(
        [(None, 16_386, 16_384), (None, 2**40, 16_386)]
    )


def test_freshness_status_escalates_only_above_threshold(spark):
    df = make_df(spark, "time timestamp_ntz", [(NOON,), (None,)])
    check_times = [NOON + timedelta(hours=hours) for hours in (-1, 24, 24.5, 48, 48.5)]
    assert check_freshness(df, "time", check_times).select(
        "age_hours", "status"
    ).collect() == [
        (-1, "pass"),
        (24, "pass"),
        (24.5, "warn"),
        (48, "warn"),
        (48.5, "error"),
    ]
