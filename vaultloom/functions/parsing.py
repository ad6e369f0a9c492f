"""Validation and parsing of values that arrive as raw strings or epoch numbers.

Spark's casts alone are too permissive ('2016', '1e3', time zones, tabs), so every format has a
validation predicate as well as a conversion. Separating the two lets a strict load validate each
value once, in a filter, and convert only the columns that are used downstream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from vaultloom.functions.names import quoted
from vaultloom.functions.years import (
    Years,
    epoch_millis_in,
    iso_text_in,
    iso_text_may_be_in,
    time_in,
)

# Patterns for valid values, excluding leading and trailing spaces. Year zero is rejected.
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
AMOUNT_PATTERN = r"[+-]?\d{1,15}(?:\.\d{1,2})?"
ID_PATTERN = r"\d{1,18}"

MILLIS_PER_DAY = 86_400_000

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999


@dataclass(frozen=True)
class ValueFormat:
    """The format of a raw value. Methods take a column name and return a Spark SQL expression.

    Attributes:
        test: SQL predicate that checks whether `$raw` is valid.
        conversion: SQL that converts a valid `$raw` to its type. Must not fail on invalid input.
    """

    test: str
    conversion: str

    def accepts(self, column: str) -> str:
        """Return SQL that checks whether the value is valid; it yields null for null input."""
        return self.test.replace("$raw", quoted(column))

    def convert(self, column: str) -> str:
        """Return SQL that converts an already validated value."""
        return self.conversion.replace("$raw", quoted(column))

    def read(self, column: str) -> str:
        """Return SQL that converts the value, yielding null if it is invalid."""
        return f"if({self.accepts(column)}, {self.convert(column)}, NULL)"


@dataclass(frozen=True)
class TimeFormat(ValueFormat):
    """A date or time format whose year is cheaper to determine than its fully parsed value.

    Attributes:
        year: SQL that extracts the year of a valid `$raw`. Must not fail on invalid input.
        in_years: Builds a year filter for valid values that supports predicate pushdown.
        may_be_in_years: Builds the pushed-down part of that filter, if pushdown is only partial.
    """

    year: str
    in_years: Callable[[str, Years], Column]
    may_be_in_years: Callable[[str, Years], Column] | None = None

    def year_of(self, column: str) -> str:
        """Return SQL that extracts the year of an already validated value."""
        return self.year.replace("$raw", quoted(column))


def _regex_match_sql(pattern: str) -> str:
    return rf"$raw RLIKE r'\A *{pattern} *\z'"


def _build_iso_time_format(data_type: str) -> TimeFormat:
    """Build an ISO date or timestamp format. The cast rejects invalid dates such as 30 February."""
    well_formed = _regex_match_sql(f"{DATE_PATTERN}(?:[ T]{TIME_OF_DAY_PATTERN})?")
    return TimeFormat(
        test=f"{well_formed} AND try_cast($raw AS date) IS NOT NULL",
        conversion=f"try_cast($raw AS {data_type})",
        year="year(try_cast($raw AS date))",
        in_years=iso_text_in,
        may_be_in_years=iso_text_may_be_in,
    )


_VALID_EPOCH_MILLIS_SQL = f"$raw >= 0 AND $raw <= {MAX_EPOCH_MILLIS}"

AMOUNT = ValueFormat(
    _regex_match_sql(AMOUNT_PATTERN), "try_cast($raw AS decimal(18,2))"
)
NUMERIC_ID = ValueFormat(_regex_match_sql(ID_PATTERN), "try_cast($raw AS bigint)")
ISO_TIMESTAMP = _build_iso_time_format("timestamp")
ISO_DATE = _build_iso_time_format("date")
EPOCH_MILLIS = TimeFormat(
    test=_VALID_EPOCH_MILLIS_SQL,
    conversion=f"if({_VALID_EPOCH_MILLIS_SQL}, timestamp_millis($raw), NULL)",
    year=f"if({_VALID_EPOCH_MILLIS_SQL}, year(date_from_unix_date($raw div {MILLIS_PER_DAY})), NULL)",
    in_years=epoch_millis_in,
)
ALREADY_TYPED = TimeFormat(
    test="true", conversion="$raw", year="year($raw)", in_years=time_in
)


def truncate_amount(column: str) -> Column:
    """Truncate an amount toward zero, returning null if it overflows a 32-bit integer."""
    return col(column).cast("bigint").try_cast("int")


def truncate_to_seconds(column: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(column))
