"""Passing and failing cases for each type of declarative data quality check."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import row_multiset, create_df
from vaultloom.quality import checks

SCHEMA = "id bigint, code string, day date, typed_in string, amount decimal(18,2)"
ROWS = [
    (1, "MIR", date(2013, 1, 1), "2013-01-01", Decimal(1)),
    (2, "VISA", date(2020, 12, 31), "yesterday", Decimal(2)),
    (3, "VISA", date(2021, 1, 1), None, Decimal(3)),
    (4, None, None, None, Decimal(10)),
    (5, "MIR", None, None, None),
]
COLUMNS = ["id", "code", "day", "typed_in", "amount"]
TIME_BOUNDS = "2013-01-01 00:00:00", "2020-12-31 00:00:00"

# Case name -> (check, expected observed value, expected success flag).
CASES = {
    "right size": (checks.row_count(5), 5, True),
    "wrong size": (checks.row_count(6), 5, False),
    "right width": (checks.column_count(5), 5, True),
    "wrong width": (checks.column_count(4), 5, False),
    "in order": (checks.column_order(COLUMNS), 0, True),
    "reversed": (checks.column_order(COLUMNS[::-1]), 4, False),
    "one column short": (checks.column_order([*COLUMNS, "more"]), 1, False),
    "filled": (checks.not_null("id"), 0, True),
    "has nulls": (checks.not_null("day"), 2, False),
    "few codes": (checks.distinct_count("code", 2, 2), 2, True),
    "too many codes": (checks.distinct_count("code", high=1), 2, False),
    "same set": (checks.value_set("code", ["VISA", "MIR"]), 0, True),
    "code missing": (checks.value_set("code", ["VISA", "MIR", "MASTER"]), 1, False),
    "code misspelled": (checks.value_set("code", ["visa", "MIR"]), 2, False),
    "all inside": (checks.values_between("id", 1, 5), 0, True),
    "one day late": (
        checks.values_between("day", *TIME_BOUNDS, as_times=True),
        1,
        False,
    ),
    "not a time": (
        checks.values_between("typed_in", *TIME_BOUNDS, as_times=True),
        1,
        False,
    ),
    "least inside": (checks.min_between("id", 1, 1), 1, True),
    "least too small": (checks.min_between("id", low=2), 1, False),
    "earliest day": (
        checks.min_between("day", low=datetime(2013, 1, 1)),
        1_356_998_400,
        True,
    ),
    "greatest inside": (checks.max_between("id", high=5), 5, True),
    "greatest too large": (checks.max_between("id", 1, 4), 5, False),
    "mean inside": (checks.mean_between("amount", 4, 4), 4, True),
    "mean outside": (checks.mean_between("id", 3.5), 3, False),
    "median inside": (checks.median_between("amount", 2, 3), 2.5, True),
    "median outside": (checks.median_between("id", high=2), 3, False),
    "no such column": (checks.not_null("absent"), None, False),
    "not a number": (checks.mean_between("code"), None, False),
}


def get_check_results(table, suite):
    report = row_multiset(
        checks.run_checks(table, suite), "check_name", "observed", "success"
    )
    return {name: (observed, success) for name, observed, success in report}


@pytest.fixture(scope="module")
def report(spark):
    suite = [check.named(name) for name, (check, *_) in CASES.items()]
    return get_check_results(create_df(spark, SCHEMA, ROWS), suite)


@pytest.mark.parametrize("name", CASES)
def test_check_reports_expected_result(report, name):
    assert report[name] == CASES[name][1:]


def test_statistic_checks_fail_on_all_null_column(spark):
    check_factories = (
        checks.min_between,
        checks.max_between,
        checks.mean_between,
        checks.median_between,
    )
    report = get_check_results(
        create_df(spark, SCHEMA, ROWS[-1:]),
        [factory("amount") for factory in check_factories],
    )
    assert list(report.values()) == [(None, False)] * 4


def test_empty_suite_raises(spark):
    with pytest.raises(ValueError, match="no checks"):
        checks.run_checks(spark.range(1), [])
