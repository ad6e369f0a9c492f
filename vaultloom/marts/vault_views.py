"""Query helpers for the vault: point-in-time (PIT) and bridge tables, end dates and a dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    lead,
    posexplode,
    when,
)

from vaultloom.functions.years import year_start
from vaultloom.operators.keys import first_per_key
from vaultloom.plans.telecom import (
    HUB_USER,
    LINK_BILLING,
    LINK_USER_ACCOUNT,
    LINK_USER_DEVICE,
    SAT_MASTER,
    SAT_PAY,
    SAT_USER,
)

SEGMENT_COLUMNS = ("legal_type", "district", "billing_mode", "is_vip")


class VaultTables(Protocol):
    """Read interface for a vault or a point-in-time snapshot of one."""

    def read(self, table: str) -> DataFrame:
        """Read a vault table by name."""


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' where the condition is true, and 'N' where it is false or null."""
    return when(condition, "Y").otherwise("N")


def with_load_end_date(satellite: DataFrame, parent_key: str) -> DataFrame:
    """Add `load_end_date` (the parent's next load date) and a `latest` flag to a satellite.

    Rows with a null parent key are dropped. The window runs over one row per parent and load,
    regardless of how many rows the load added.
    """
    next_load = lead("load_date").over(
        Window.partitionBy(parent_key).orderBy("load_date")
    )
    loads = (
        satellite.select(parent_key, "load_date")
        .distinct()
        .withColumn("load_end_date", next_load)
    )
    return satellite.join(loads, [parent_key, "load_date"]).select(
        *satellite.columns,
        "load_end_date",
        yes_no_flag(isnull("load_end_date")).alias("latest"),
    )


def point_in_time(
    hub: DataFrame,
    key: str,
    satellites: Mapping[str, DataFrame],
    snapshots: Sequence[Column],
) -> DataFrame:
    """Build a PIT table with each satellite's latest load date per hub key and `snapshot_at`.

    Snapshots taken before a hub key was loaded are omitted. `satellites` maps output column names
    to satellites. Each is aggregated to one row per key before the join, and the snapshots are
    exploded last.
    """
    load_date = col("load_date")
    pit_df = hub.where(isnotnull(key)).select(key, "load_date")
    for name, satellite in satellites.items():
        latest_loads = (
            F.max(when(load_date <= snapshot, load_date)) for snapshot in snapshots
        )
        pit_df = pit_df.join(
            satellite.groupBy(key).agg(array(*latest_loads).alias(name)), key, "left"
        )
    return (
        pit_df.select(
            "*", posexplode(array(*snapshots)).alias("position", "snapshot_at")
        )
        .where(load_date <= col("snapshot_at"))
        .select(
            key,
            "snapshot_at",
            *(get(name, "position").alias(name) for name in satellites),
        )
    )


def user_point_in_time(vault: VaultTables, years: Sequence[int]) -> DataFrame:
    """Build the PIT table for users and their three satellites, as of 1 January of each year."""
    satellites = {
        "user_load_date": vault.read(SAT_USER.table),
        "pay_load_date": vault.read(SAT_PAY.table),
        "mdm_load_date": vault.read(SAT_MASTER.table),
    }
    snapshots = [year_start(year) for year in years]
    return point_in_time(vault.read(HUB_USER.table), "user_pk", satellites, snapshots)


def account_service_bridge(vault: VaultTables) -> DataFrame:
    """Build a bridge table linking accounts to their users and those users' billed services."""
    bridge_keys = ["account_pk", "user_pk", "service_pk"]
    accounts = (
        vault.read(LINK_USER_ACCOUNT.table).select(bridge_keys[:2]).dropna().distinct()
    )
    services = (
        vault.read(LINK_BILLING.table)
        .dropna(subset=bridge_keys[1:])
        .groupBy(bridge_keys[1:])
        .agg(
            F.min("effective_from").alias("first_billed"),
            F.max("effective_from").alias("last_billed"),
            count_distinct("billing_period_pk").alias("period_count"),
            count_distinct("tariff_pk").alias("tariff_count"),
        )
    )
    return accounts.join(services, "user_pk").select("account_pk", *services.columns)


def current_users(vault: VaultTables) -> DataFrame:
    """Build the current user dimension: segment, latest phone, and account and device counts."""

    def get_latest_records(table: str, *order_by: str) -> DataFrame:
        return first_per_key(
            vault.read(table), ["user_pk"], [*map(desc_nulls_last, order_by)]
        )

    def count_per_user(table: str, key: str, alias: str) -> DataFrame:
        return (
            vault.read(table).groupBy("user_pk").agg(count_distinct(key).alias(alias))
        )

    users = (
        vault.read(HUB_USER.table)
        .where(isnotnull("user_pk"))
        .select("user_pk", "user_key")
    )
    for attributes_df in (
        get_latest_records(SAT_MASTER.table, "load_date").select(
            "user_pk", *SEGMENT_COLUMNS
        ),
        get_latest_records(
            SAT_USER.table, "load_date", "effective_from", "phone"
        ).select("user_pk", "phone"),
        count_per_user(LINK_USER_ACCOUNT.table, "account_pk", "account_count"),
        count_per_user(LINK_USER_DEVICE.table, "device_id_pk", "device_count"),
    ):
        users = users.join(attributes_df, "user_pk", "left")
    return users.fillna(0, ["account_count", "device_count"])
