"""Validity intervals derived from event streams. Each interval starts at a state change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from vaultloom.functions.hashing import normalize
from vaultloom.marts.vault_views import SEGMENT_COLUMNS
from vaultloom.operators.frames import union_by_name
from vaultloom.operators.keys import first_per_key
from vaultloom.operators.timeline import (
    Timeline,
    lead_value,
    key_total,
    lag_value,
    running_total,
)


def user_history(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change to a user's segment.

    The initial record has a null `valid_from`. A delete closes the current version without opening
    a new one. Edits with the same timestamp are deduplicated, keeping the last one delivered.
    """
    deduped_edits = first_per_key(edits, ["id", "edited_at"], [desc("edit_id")])
    states = union_by_name(
        [master.withColumn("is_deleted", lit(False)), deduped_edits]
    ).select(
        "id",
        col("edited_at").alias("valid_from"),
        struct("is_deleted", *SEGMENT_COLUMNS).alias("state"),
    )
    is_active = ~col("state.is_deleted")
    changes = (
        Timeline.of(states, ["id"], ["valid_from"])
        .with_measures(before=lag_value("state"))
        .where(~col("state").eqNullSafe(col("before")))
        .with_measures(
            version_no=running_total(is_active.cast("int")),
            valid_to=lead_value("valid_from"),
        )
    )
    return changes.rows.where(is_active).select(
        "id",
        col("version_no").cast("int"),
        *(f"state.{name}" for name in SEGMENT_COLUMNS),
        "valid_from",
        "valid_to",
    )


def device_addresses(traffic: DataFrame) -> DataFrame:
    """Return traffic records that have a user, device and IP address, with strings normalized."""
    normalized_cols = (
        normalize(name).alias(name) for name in ("device_id", "device_ip_addr")
    )
    is_complete = (
        "user_id IS NOT NULL AND trim(device_id) != '' AND trim(device_ip_addr) != ''"
    )
    return traffic.where(is_complete).select("user_id", *normalized_cols, "event")


def address_history(traffic: DataFrame) -> DataFrame:
    """Return one numbered row per run of consecutive records with the same IP address.

    Runs are computed per user and device (gaps and islands).
    """
    records = device_addresses(traffic).withColumn("records", lit(1).cast("bigint"))
    keys = ["user_id", "device_id"]
    order_by = ["event", "device_ip_addr"]
    preceding_count = col("so_far") - col("records")
    run_starts = (
        Timeline.of(records, keys, order_by, additive=["records"])
        .with_measures(
            before=lag_value("device_ip_addr"),
            so_far=running_total("records"),
            all_records=key_total("records"),
        )
        .where(~col("device_ip_addr").eqNullSafe(col("before")))
        .with_measures(
            run_no=running_total(lit(1)),
            valid_to=lead_value("event"),
            run_end=lead_value(preceding_count),
        )
    )
    return run_starts.rows.select(
        *keys,
        "run_no",
        "device_ip_addr",
        col("event").alias("valid_from"),
        "valid_to",
        (coalesce("run_end", "all_records") - preceding_count).alias("record_count"),
    )


def service_spans(issues: DataFrame) -> DataFrame:
    """Derive active intervals per user and service from Connect and Disconnect tickets.

    Tickets that repeat the current state are ignored. Connect sorts first on timestamp ties.
    """
    tickets = issues.where(col("title").isin("Connect", "Disconnect")).select(
        "user_id",
        normalize("service").alias("service"),
        "start_time",
        (col("title") == "Disconnect").alias("off"),
    )
    keys = ["user_id", "service"]
    transitions = (
        Timeline.of(tickets, keys, ["start_time", "off"])
        .with_measures(was_off=lag_value("off"))
        .where(col("off") != coalesce("was_off", lit(True)))
        .with_measures(disconnected_at=lead_value("start_time"))
    )
    connected_at = col("start_time").alias("connected_at")
    return transitions.rows.where(~col("off")).select(
        *keys, connected_at, "disconnected_at"
    )
