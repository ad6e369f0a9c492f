"""Track the years loaded into a vault table, using the labels and notes of its appends."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from vaultloom.functions.years import to_utc

_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_LABEL_PATTERN = re.compile(r"(?P<first>\d{4})-(?P<last>\d{4})(?:@(?P<time>.+))?")


class BackdatedLoadError(ValueError):
    """Raised when a year's first load would predate existing loads and so rewrite history."""


class UnloadedRowsError(ValueError):
    """Raised when a loaded year has late-arriving rows, which require a later load time."""


@dataclass(frozen=True)
class Load:
    """A range of years that are loaded together.

    With a `time`, the years form a single load. Without one, each year is a separate load, dated
    according to the yearly schedule. Once `rows` holds the source row count per year, `taken`
    includes only the years that have rows; all others can still be loaded later.
    """

    years: range
    time: datetime | None = None
    rows: Mapping[int, int] | None = None

    @classmethod
    def of(
        cls,
        years: range,
        time: datetime | None = None,
        row_counts: Mapping[int, int] | None = None,
    ) -> Load:
        """Create a normalized load, treating a single year at its scheduled time as scheduled."""
        time = time and to_utc(time)
        included_years = cls(years, time, row_counts).taken
        is_scheduled = (
            time
            and len(included_years) == 1
            and _time_sort_key(time) == (included_years[0] + 1, 0)
        )
        return cls(years, None if is_scheduled else time, row_counts)

    @classmethod
    def from_labels(
        cls,
        labels: Iterable[str],
        get_note: Callable[[str], list | None] = lambda _: None,
    ) -> list[Load]:
        """Parse loads from append labels, reading row counts from their notes where present."""
        matches = filter(None, map(_LABEL_PATTERN.fullmatch, labels))
        return [
            cls.of(
                range(int(match["first"]), int(match["last"]) + 1),
                match["time"] and datetime.strptime(match["time"], _TIME_FORMAT),
                dict(get_note(match[0]) or ()) or None,
            )
            for match in matches
        ]

    @property
    def taken(self) -> Sequence[int]:
        return self.years if self.rows is None else sorted(self.rows)

    @property
    def label(self) -> str:
        year_span = f"{self.taken[0]:04d}-{self.taken[-1]:04d}"
        return (
            f"{year_span}@{self.time.strftime(_TIME_FORMAT)}"
            if self.time
            else year_span
        )

    @property
    def note(self) -> list | None:
        return self.rows and sorted(self.rows.items())

    def done_by(self, completed_loads: Iterable[Load]) -> set[int]:
        """Return this load's years that `completed_loads` already cover at the same load time."""
        same_time_loads = (load for load in completed_loads if load.time == self.time)
        return {
            year
            for load in same_time_loads
            for year in load.taken
            if year in self.years
        }

    def remainder(
        self, completed_loads: Sequence[Load], processed_years: Container[int] = ()
    ) -> Load | None:
        """Return the part of this load not covered by `completed_loads`, or None if there is none.

        Scheduled years must be loaded in order, except for `processed_years`, which were run
        before but had no rows then. A row with a mistyped, far-future year therefore does not
        block other years. A load with an explicit time may follow any other load.
        """
        loaded_years = self.done_by(completed_loads)
        pending_years = [year for year in self.taken if year not in loaded_years]
        if not pending_years:
            return None
        first_new_year = next(
            (year for year in pending_years if year not in processed_years), None
        )
        if (
            first_new_year
            and not self.time
            and count_loads_after(first_new_year, completed_loads)
        ):
            raise BackdatedLoadError(
                f"{first_new_year} would be loaded behind a stored load; give it a later load time"
            )
        row_counts = self.rows and {year: self.rows[year] for year in pending_years}
        return Load(
            range(pending_years[0], pending_years[-1] + 1), self.time, row_counts
        )


def count_loads_after(year: int, completed_loads: Iterable[Load]) -> int:
    """Count the completed loads dated later than the scheduled load of `year`."""
    return sum(
        (
            _time_sort_key(load.time) > (year + 1, 0)
            if load.time
            else sum(y > year for y in load.taken)
        )
        for load in completed_loads
    )


def validate_all_rows_loaded(
    row_counts: Mapping[int, int], completed_loads: Iterable[Load]
) -> None:
    """Raise `UnloadedRowsError` if a loaded year has more rows than any of its loads recorded."""
    max_counts: dict[int, int] = {}
    for load in completed_loads:
        for year, count in (load.rows or {}).items():
            max_counts[year] = max(count, max_counts.get(year, 0))
    increases = [
        f"{y} (+{n - max_counts[y]})"
        for y, n in sorted(row_counts.items())
        if n > max_counts.get(y, n)
    ]
    if increases:
        raise UnloadedRowsError(
            f"finished years have gained rows: {', '.join(increases)}; all other years are loaded, "
            "and these need a refill with a later load time"
        )


def _time_sort_key(time: datetime) -> tuple[int, float]:
    """Return (year, seconds since the year's start), which unlike `datetime` extends past 9999."""
    return (
        time.year,
        (time - datetime(time.year, 1, 1, tzinfo=timezone.utc)).total_seconds(),
    )
