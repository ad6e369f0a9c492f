"""Bringing a continuous job up to date from feeds that were archived before it existed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from vaultloom.functions.years import instant
from vaultloom.operators.frames import session_of
from vaultloom.session import map_concurrently
from vaultloom.sources.feeds import FEEDS, Inputs
from vaultloom.streaming.base import StreamJob


def _delivered(time: Column, since: datetime | None, until: datetime | None) -> Column:
    """A row without a delivery time belongs to the period that has no start."""
    before_end = time < instant(until) if until else lit(True)
    return (
        (time >= instant(since)) & before_end if since else time.isNull() | before_end
    )


def land(
    archive: Inputs,
    landing: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Copy the rows delivered in a period to the landing folder, unchanged."""

    def copy(feed: str) -> None:
        rows = archive[feed].where(
            _delivered(col(FEEDS[feed].delivered_at), since, until)
        )
        rows.write.parquet(FEEDS[feed].path(landing), mode="append")

    map_concurrently(session_of(archive), copy, archive)


def replay(
    job: StreamJob, archive: Inputs, landing: str, pauses: Sequence[datetime]
) -> None:
    """Pass the whole archive through `job` in delivery order, stopping it at each of `pauses`."""
    for since, until in pairwise([None, *sorted(pauses), None]):
        land(archive, landing, since, until)
        job.catch_up(landing)
