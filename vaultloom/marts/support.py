"""Support ticket reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
)

from vaultloom.functions.hashing import normalize
from vaultloom.functions.measures import total
from vaultloom.operators.frames import combine_summaries, union_by_name
from vaultloom.operators.quantiles import exact_quantiles, value_counts
from vaultloom.operators.timeline import Timeline, running_total

RESOLUTION_QUANTILES = {"median_seconds": 0.5, "p90_seconds": 0.9}


def issue_resolution(issues: DataFrame) -> DataFrame:
    """Return ticket counts and exact resolution time statistics per year, service and title.

    Open tickets and tickets with a negative duration are counted but excluded from the statistics.
    """
    keys = ["year", "service", "title"]
    tickets = issues.select(
        "year",
        normalize("service").alias("service"),
        normalize("title").alias("title"),
        ((unix_micros("end_time") - unix_micros("start_time")) / 1e6).alias("seconds"),
    )
    duration_counts = value_counts(tickets, keys, "seconds")
    seconds = col("seconds")
    occurrences = col("occurrences")
    valid_occurrences = when(seconds >= 0, occurrences)
    counts = duration_counts.groupBy(*keys).agg(
        total(occurrences).alias("ticket_count"),
        total(when(seconds.isNull(), occurrences)).alias("open_count"),
        total(when(seconds < 0, occurrences)).alias("reversed_count"),
        (F.sum(seconds * valid_occurrences) / F.sum(valid_occurrences)).alias(
            "mean_seconds"
        ),
    )
    quantiles = exact_quantiles(
        duration_counts.where(seconds >= 0), keys, "seconds", RESOLUTION_QUANTILES
    )
    return combine_summaries([counts, quantiles], keys)


def traffic_during_issues(issues: DataFrame, traffic: DataFrame) -> DataFrame:
    """For each closed ticket, return the user's record count and bytes received while it was open.

    A range join would scale with tickets times records. Instead, each ticket's start and end are
    unioned with the user's traffic, and the running totals at those two points are subtracted.
    """
    ticket_keys = ["user_id", "start_time", "end_time"]
    boundaries = issues.where("start_time < end_time").select(
        *ticket_keys, explode(array("start_time", "end_time")).alias("at")
    )
    usage = traffic.select("user_id", col("event").alias("at"), "bytes_received")
    is_record = isnull("start_time")
    events = union_by_name([boundaries, usage]).select(
        *ticket_keys,
        "at",
        is_record.alias("is_record"),
        is_record.cast("bigint").alias("records"),
        coalesce("bytes_received", lit(0)).cast("decimal(20,0)").alias("bytes"),
    )
    # Boundaries sort before records with the same timestamp, so the interval is [start, end).
    timeline = Timeline.of(
        events, ["user_id"], ["at", "is_record"], additive=["records", "bytes"]
    )
    timeline = timeline.with_measures(
        record_count=running_total("records"), bytes_received=running_total("bytes")
    )

    def total_while_open(name: str) -> Column:
        start_total, end_total = (
            F.max(when(col("at") == col(boundary), col(name)))
            for boundary in ticket_keys[1:]
        )
        return (end_total - start_total).cast("bigint").alias(name)

    boundary_totals = timeline.rows.where(~col("is_record"))
    return boundary_totals.groupBy(*ticket_keys).agg(
        total_while_open("record_count"), total_while_open("bytes_received")
    )
