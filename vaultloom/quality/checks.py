"""Declarative data quality checks for any table.

Each check computes one metric and passes if it is within optional, inclusive bounds. Checks on
column values ignore nulls, and a check on a statistic fails if there are no values to aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import AtomicType, DataType, DateType, DecimalType, NumericType

from vaultloom.functions.years import timestamp_literal
from vaultloom.operators.frames import explode_rows, combine_summaries
from vaultloom.operators.quantiles import exact_quantiles, value_counts


@dataclass(frozen=True)
class Check:
    """A named metric and its allowed bounds.

    `observe` returns either an aggregate expression, evaluated with all the others in a single
    pass over the table, or a single-value DataFrame that is computed separately. If `equal_to` is
    set, the metric must equal that aggregate of the same table instead.
    """

    name: str
    column: str | None
    observe: Callable[[DataFrame], Column | DataFrame]
    low: object = None
    high: object = None
    column_type: type[DataType] = DataType
    equal_to: Callable[[], Column] | None = None

    def named(self, name: str) -> Check:
        """Return a copy of this check that is reported under a different name."""
        return replace(self, name=name)

    def applies_to(self, table: DataFrame) -> bool:
        """Return whether the checked column, if any, exists and has a supported data type."""
        return self.column is None or (
            self.column in table.columns
            and isinstance(table.schema[self.column].dataType, self.column_type)
        )


def _bound_literal(bound: object) -> Column:
    return timestamp_literal(bound) if isinstance(bound, datetime) else lit(bound)


def bounds_violation(
    value: Column, low: object, high: object, as_times: bool = False
) -> Column:
    """Return 'before' for a value below `low`, 'after' for one above `high`, and null otherwise.

    With `as_times`, the value and the bounds may be strings and are compared as timestamps.
    """
    low = _bound_literal(low)
    high = _bound_literal(high)
    if as_times:
        value = value.try_cast("timestamp")
        low = low.cast("timestamp")
        high = high.cast("timestamp")
    return when(value < low, "before").when(value > high, "after")


def within(value: Column, low: object = None, high: object = None) -> Column:
    """Return whether the value is non-null and within the bounds."""
    return value.isNotNull() & bounds_violation(value, low, high).isNull()


def row_count(expected: int) -> Check:
    """Check that the table has the expected number of rows."""
    return Check("row_count", None, lambda _: count("*"), expected, expected)


def column_count(expected: int) -> Check:
    """Check that the table has the expected number of columns."""
    return Check(
        "column_count", None, lambda table: lit(len(table.columns)), expected, expected
    )


def column_order(expected: Sequence[str]) -> Check:
    """Check the column names and their order. Reports the number of mismatched positions."""

    def count_mismatches(table: DataFrame) -> Column:
        return lit(
            sum(actual != name for actual, name in zip_longest(table.columns, expected))
        )

    return Check("column_order", None, count_mismatches, 0, 0)


def not_null(column: str) -> Check:
    """Check that the column has no nulls. Reports the null count."""
    return Check("not_null", column, lambda _: count_if(isnull(column)), 0, 0)


def distinct_count(
    column: str, low: int | None = None, high: int | None = None
) -> Check:
    """Check that the exact distinct count is within the bounds."""
    return Check(
        "distinct_count",
        column,
        lambda _: count_distinct(column),
        low,
        high,
        AtomicType,
    )


def all_distinct(column: str) -> Check:
    """Check that the column has no duplicate values. Reports the distinct count."""
    return replace(distinct_count(column), equal_to=lambda: count(column))


def value_set(column: str, expected: Collection[object]) -> Check:
    """Check that the column's distinct values are exactly the expected set.

    Reports the number of unexpected values plus the number of missing ones.
    """

    def count_differences(_: DataFrame) -> Column:
        expected_set = set(expected)
        present_flags = (
            count_if(col(column) == value) > 0 for value in sorted(expected_set)
        )
        matched_count = sum((flag.cast("int") for flag in present_flags), lit(0))
        return (count_distinct(column) - matched_count) + (
            len(expected_set) - matched_count
        )

    return Check("value_set", column, count_differences, 0, 0, AtomicType)


def values_between(
    column: str, low: object = None, high: object = None, as_times: bool = False
) -> Check:
    """Check that every value is within the bounds. Reports the number of violations.

    With `as_times`, values that cannot be cast to a timestamp also count as violations.
    """

    def count_violations(_: DataFrame) -> Column:
        value = col(column)
        is_invalid = bounds_violation(value, low, high, as_times).isNotNull()
        if as_times:
            is_invalid |= value.isNotNull() & value.try_cast("timestamp").isNull()
        return count_if(is_invalid)

    return Check("values_between", column, count_violations, 0, 0, AtomicType)


def min_between(column: str, low: object = None, high: object = None) -> Check:
    """Check that the minimum is within the bounds."""
    return Check("min_between", column, lambda _: F.min(column), low, high, AtomicType)


def max_between(column: str, low: object = None, high: object = None) -> Check:
    """Check that the maximum is within the bounds."""
    return Check("max_between", column, lambda _: F.max(column), low, high, AtomicType)


def mean_between(
    column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Check that the mean is within the bounds."""

    def compute_mean(table: DataFrame) -> Column:
        if isinstance(table.schema[column].dataType, DecimalType):
            # Spark's avg() of a decimal column adds only four digits to the input scale.
            return try_divide(F.sum(column).cast("double"), count(column))
        return avg(column)

    return Check("mean_between", column, compute_mean, low, high, NumericType)


def median_between(
    column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Check that the exact median is within the bounds."""

    def compute_median(table: DataFrame) -> DataFrame:
        counts_df = value_counts(table.select(col(column).alias("value")), [], "value")
        return exact_quantiles(counts_df, [], "value", {"median": 0.5})

    return Check("median_between", column, compute_median, low, high, NumericType)


def run_checks(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `check_name`, `column_name`, `observed` and `success`.

    A check that fails or does not apply to the table never prevents the others from running.
    Observed dates and timestamps are reported in seconds since the Unix epoch.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    agg_exprs = [count("*").alias("rows")]
    metric_dfs = []
    for index, check in enumerate(checks):
        observed = check.observe(table) if check.applies_to(table) else lit(None)
        if isinstance(observed, DataFrame):
            metric_dfs.append(observed.toDF(f"check_{index}"))
        else:
            agg_exprs.append(observed.alias(f"check_{index}"))
        if check.equal_to and check.applies_to(table):
            agg_exprs.append(check.equal_to().alias(f"bound_{index}"))
    observations_df = combine_summaries([table.agg(*agg_exprs), *metric_dfs])

    def build_result(index: int, check: Check) -> dict[str, Column | str]:
        observed = col(f"check_{index}")
        if isinstance(observations_df.schema[f"check_{index}"].dataType, DateType):
            observed = observed.cast("timestamp")
        bounds = check.low, check.high
        if f"bound_{index}" in observations_df.columns:
            bounds = (col(f"bound_{index}"),) * 2
        return {
            "check_name": check.name,
            "column_name": lit(check.column).cast("string"),
            "observed": observed.try_cast("double"),
            "success": within(observed, *bounds),
        }

    return observations_df.select(
        explode_rows(build_result(*item) for item in enumerate(checks))
    )
