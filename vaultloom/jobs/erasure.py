"""User data erasure for the warehouse, the only exception to the vault being insert-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, every, expr, isnotnull

from vaultloom.functions.hashing import hash_key
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.operators.keys import first_per_key, prepare_lookup
from vaultloom.operators.staging import stage
from vaultloom.plans.telecom import (
    HUB_ACCOUNT,
    LINK_USER_ACCOUNT,
    SAT_DEVICE,
    TRAFFIC_STAGE,
)
from vaultloom.session import map_concurrently
from vaultloom.sources.feeds import FEEDS
from vaultloom.storage.append_table import AppendTable
from vaultloom.storage.year_table import YearPartitionedTable

_Deletion = tuple[AppendTable | YearPartitionedTable, Column, DataFrame]


def get_deleted_users(edits_df: DataFrame) -> DataFrame:
    """Return the `user_id` of each user whose latest edit deletes their master record."""
    latest_df = first_per_key(edits_df, ["id"], [desc("edited_at"), desc("edit_id")])
    return latest_df.where("is_deleted").select(col("id").alias("user_id"))


def erase_users(warehouse: Warehouse, users_df: DataFrame) -> None:
    """Delete all rows for each `user_id` in `users_df` from the ODS, quarantine tables and vault.

    This includes the users' addresses and any accounts that no other user pays into. Only
    directories with matching rows are rewritten, including those superseded by compaction. The
    inputs are not modified, so the erasure must be repeated after backfilling a year from them.

    An interrupted erasure must be rerun before any other job; the rerun gives the same result.
    """
    ods, vault = warehouse.ods, warehouse.vault
    user_ids_df = _build_erasure_lookup(users_df.select(col("user_id").cast("bigint")))
    user_hashes_df = _build_erasure_lookup(
        users_df.select(col("user_id").cast("bigint")).select(hash_key("user_id"))
    )

    direct_deletions: list[_Deletion] = [
        (table, col("user_pk"), user_hashes_df)
        for table in vault.tables.values()
        if "user_pk" in table.schema.names
    ]
    for spec in vault.model.stages:
        user_column = spec.entities["user"]
        direct_deletions.append((ods.table(spec.name), col(user_column), user_ids_df))
        direct_deletions.append(
            (
                ods.quarantine(spec.name),
                FEEDS[spec.name].value(user_column),
                user_ids_df,
            )
        )
    for table, *_ in direct_deletions:
        table.rewriter.finish()

    # Run indirect deletions first: rows without a user key are found through rows that have one.
    for deletions in (
        _plan_indirect_deletions(warehouse, user_ids_df, user_hashes_df),
        direct_deletions,
    ):
        map_concurrently(
            ods.spark,
            lambda deletion: deletion[0].delete_rows(*deletion[1:]),
            deletions,
        )


def _build_erasure_lookup(keys_df: DataFrame) -> DataFrame:
    return prepare_lookup(keys_df.toDF("doomed_key").dropna().distinct())


def _plan_indirect_deletions(
    warehouse: Warehouse, user_ids_df: DataFrame, user_hashes_df: DataFrame
) -> Sequence[_Deletion]:
    tables, deletions = warehouse.vault.tables, []
    if SAT_DEVICE.table in tables:
        traffic_df = warehouse.ods.read("traffic").join(
            user_ids_df, expr("user_id = doomed_key"), "left_semi"
        )
        hashdiffs_df = stage(traffic_df, TRAFFIC_STAGE).select(SAT_DEVICE.hashdiff)
        deletions.append(
            (
                tables[SAT_DEVICE.table],
                col(SAT_DEVICE.hashdiff),
                _build_erasure_lookup(hashdiffs_df),
            )
        )
    if {HUB_ACCOUNT.table, LINK_USER_ACCOUNT.table} <= tables.keys():
        orphaned_accounts_df = (
            warehouse.vault.read(LINK_USER_ACCOUNT.table)
            .join(user_hashes_df, expr("user_pk = doomed_key"), "left")
            .groupBy(HUB_ACCOUNT.key)
            .agg(every(isnotnull("doomed_key")).alias("abandoned"))
            .where("abandoned")
            .select(HUB_ACCOUNT.key)
        )
        deletions.append(
            (
                tables[HUB_ACCOUNT.table],
                col(HUB_ACCOUNT.key),
                _build_erasure_lookup(orphaned_accounts_df),
            )
        )
    return deletions
