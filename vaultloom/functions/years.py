"""Helpers and filters for calendar years, the granularity of every load.

A set of years is any non-empty Python collection of integers, most often a `range`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_date

from vaultloom.functions.names import quoted

LAST_YEAR = 9999
ALL_YEARS = range(1, LAST_YEAR + 1)

Years = Collection[int]

# An IN list evaluates a derived year once, whereas a range predicate evaluates it for each bound.
_MAX_LISTED_YEARS = 50


def year_range(first: int, last: int = LAST_YEAR) -> range:
    """Return the years from `first` to `last` inclusive; open-ended by default."""
    if not 1 <= first <= last <= LAST_YEAR:
        raise ValueError(f"not a range of years: {first} to {last}")
    return range(first, last + 1)


def _year_start_sql(year: int) -> str:
    return f"timestamp(make_date({year}, 1, 1))"


def year_start(year: int) -> Column:
    """Return the timestamp of midnight on 1 January of `year`."""
    return expr(_year_start_sql(year))


def next_year_start(year: Column) -> Column:
    """Return the timestamp of midnight on 1 January of the following year."""
    return make_date(year + 1, lit(1), lit(1)).cast("timestamp")


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is treated as UTC, not system local time."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return expr(f"TIMESTAMP '{to_utc(timestamp).isoformat()}'")


def _matches_any_year_range(
    years: Years, range_predicate: Callable[[int, int], str]
) -> Column:
    """Check whether `range_predicate(first, last)` holds for any contiguous range in `years`."""
    year_set = set(years)
    range_starts = sorted(year for year in year_set if year - 1 not in year_set)
    range_ends = sorted(year for year in year_set if year + 1 not in year_set)
    return expr(" OR ".join(map(range_predicate, range_starts, range_ends)) or "false")


def year_in(column: str, years: Years) -> Column:
    """Check whether an integer year is in `years`."""
    year_sql = quoted(column)
    if 0 < len(years) <= _MAX_LISTED_YEARS:
        return expr(f"{year_sql} IN ({', '.join(map(str, years))})")
    return _matches_any_year_range(
        years, lambda first, last: f"{year_sql} >= {first} AND {year_sql} <= {last}"
    )


def time_in(column: str, years: Years) -> Column:
    """Check whether a date or timestamp is in `years`, using ranges for Parquet data skipping."""
    time_sql = quoted(column)
    return _matches_any_year_range(
        years,
        lambda first, last: f"{time_sql} >= {_year_start_sql(first)} AND {time_sql} < {_year_start_sql(last + 1)}",
    )


def epoch_millis_in(column: str, years: Years) -> Column:
    """Like `time_in`, but for raw epoch milliseconds."""
    millis_sql = quoted(column)

    def range_predicate(first: int, last: int) -> str:
        start, end = (
            f"unix_millis({_year_start_sql(year)})" for year in (first, last + 1)
        )
        return f"{millis_sql} >= {start} AND {millis_sql} < {end}"

    return _matches_any_year_range(years, range_predicate)


def iso_text_in(column: str, years: Years) -> Column:
    """Like `time_in`, but for well-formed ISO date strings.

    No parsing is needed because dates in year Y sort lexicographically between 'Y-' and 'Y.'.
    """
    return iso_text_may_be_in(column, years) & _date_string_in_years(
        f"ltrim({quoted(column)})", years
    )


def iso_text_may_be_in(column: str, years: Years) -> Column:
    """Build a looser `iso_text_in` filter on the untrimmed string for Parquet data skipping."""
    return _date_string_in_years(quoted(column), years) | expr(
        f"startswith({quoted(column)}, ' ')"
    )


def _date_string_in_years(date_sql: str, years: Years) -> Column:
    return _matches_any_year_range(
        years,
        lambda first, last: f"{date_sql} >= '{first:04d}-' AND {date_sql} < '{last:04d}.'",
    )
