"""Customer segmentation and identity resolution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from vaultloom.functions.hashing import normalize
from vaultloom.functions.measures import sum_money, total
from vaultloom.marts.vault_views import SEGMENT_COLUMNS
from vaultloom.operators.components import connected_components
from vaultloom.operators.frames import explode_rows, combine_summaries
from vaultloom.operators.keys import allow_skew_join
from vaultloom.session import checkpoint
from vaultloom.sources.feeds import Inputs


def user_segments(user_master: DataFrame) -> DataFrame:
    """Return each known `user_id` with its segment columns, normalizing the text values."""
    text_columns = (
        normalize(name).alias(name) for name in SEGMENT_COLUMNS if name != "is_vip"
    )
    return user_master.select(col("id").alias("user_id"), *text_columns, "is_vip")


def yearly_segment_summary(feeds: Inputs, user_master: DataFrame) -> DataFrame:
    """Aggregate charges, payments, tickets and traffic by year and segment.

    Unknown users have a null segment. The feeds are pre-aggregated by user and year to avoid skew
    in the join with the master data.
    """
    measures = {
        "billing": F.sum("sum").alias("billed"),
        "payment": F.sum("sum").alias("paid"),
        "issue": count("*").alias("tickets"),
        "traffic": (total("bytes_sent") + total("bytes_received")).alias("bytes"),
    }
    group_keys = ["year", "user_id"]
    feed_totals = [
        feeds[feed].groupBy(group_keys).agg(measure)
        for feed, measure in measures.items()
    ]
    user_totals = combine_summaries(feed_totals, group_keys)
    return (
        user_totals.join(user_segments(user_master), "user_id", "left")
        .groupBy("year", *SEGMENT_COLUMNS)
        .agg(
            count("user_id").alias("user_count"),
            sum_money("billed").alias("billed"),
            sum_money("paid").alias("paid"),
            total("tickets").alias("ticket_count"),
            total("bytes").alias("traffic_bytes"),
        )
    )


def same_as_groups(payments: DataFrame) -> DataFrame:
    """Group users linked by a shared account or phone, directly or transitively.

    Each user of an identifier is linked to the smallest `user_id` that used it. This gives the same
    connected components as linking all pairs, but with one edge per user, even for a kiosk phone
    shared by millions.
    """
    identifiers = explode_rows(
        {"kind": kind, "value": normalize(kind)} for kind in ("account", "phone")
    )
    user_identifiers = checkpoint(
        payments.where(isnotnull("user_id")).select("user_id", identifiers).distinct()
    )
    shared_identifiers = (
        user_identifiers.groupBy("kind", "value")
        .agg(F.min("user_id").alias("b"), count("*").alias("users"))
        .where("users > 1")
    )
    edges = user_identifiers.withColumnRenamed("user_id", "a").join(
        allow_skew_join(shared_identifiers), ["kind", "value"]
    )
    members = checkpoint(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    user_groups = members.join(allow_skew_join(groups), "component")
    return (
        user_identifiers.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
