"""Vault audits: ODS reconciliation, referential integrity and hash key collisions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from vaultloom.functions.hashing import DELIMITER, NULL_PLACEHOLDER, hash_key, normalize
from vaultloom.functions.measures import MONEY_TOTAL_TYPE, total
from vaultloom.jobs.vault import Vault
from vaultloom.operators.deltas import with_earlier_load
from vaultloom.operators.frames import (
    literal_rows,
    explode_rows,
    union_by_name,
    union_with_label,
)
from vaultloom.plans import telecom
from vaultloom.plans.model import Link, Satellite, Stage, VaultModel
from vaultloom.quality.inventory import load_year
from vaultloom.session import checkpoint, small_tasks
from vaultloom.sources.feeds import Inputs


@dataclass(frozen=True)
class ReconciliationSpec:
    """The vault table that stores a feed's facts, and the (metric, column) totals to compare."""

    feed: str
    table: str
    totals: Sequence[tuple[str, str]] = ()


TELECOM_RECONCILIATION_SPECS = (
    ReconciliationSpec("payment", telecom.LINK_PAYMENT.table, [("amount", "sum")]),
    ReconciliationSpec("billing", telecom.LINK_BILLING.table, [("amount", "sum")]),
    ReconciliationSpec("issue", telecom.LINK_USER_SERVICE.table),
    ReconciliationSpec(
        "traffic", telecom.LINK_USER_DEVICE.table, [("bytes", "bytes_received")]
    ),
    ReconciliationSpec("mdm", telecom.SAT_MASTER.table),
)


def _link_name(link: Link) -> str:
    return link.table.removeprefix("dds_").removeprefix("link_")


def reconcile(
    ods: Inputs,
    vault: Vault,
    specs: Sequence[ReconciliationSpec] = TELECOM_RECONCILIATION_SPECS,
) -> DataFrame:
    """Compare each ODS year's row count, distinct users and totals with that year's vault inserts.

    Discrepancies are expected, because links drop duplicates and later records for existing keys.
    This report quantifies them.
    """

    def compute_metrics(
        df: DataFrame, year: Column, user_col: str, spec: ReconciliationSpec
    ) -> DataFrame:
        aggs = {"rows": count("*"), "users": count_distinct(user_col)}
        aggs |= {
            metric: total(col(name).cast("decimal(28,2)"))
            for metric, name in spec.totals
        }
        return df.groupBy(lit(spec.feed).alias("feed"), year.alias("year")).agg(
            explode_rows(
                {"metric": metric, "value": value.cast(MONEY_TOTAL_TYPE)}
                for metric, value in aggs.items()
            )
        )

    ods_metrics_df = union_by_name(
        compute_metrics(
            ods[spec.feed],
            col("year"),
            vault.model.stage(spec.feed).entities["user"],
            spec,
        )
        for spec in specs
    )
    vault_metrics_df = union_by_name(
        compute_metrics(vault.read(spec.table), load_year(), "user_pk", spec)
        for spec in specs
    )
    join_keys = ["feed", "year", "metric"]
    return (
        ods_metrics_df.withColumnRenamed("value", "ods_value")
        .join(vault_metrics_df, join_keys, "left")
        .withColumn("vault_value", coalesce("value", lit(0)).cast(MONEY_TOTAL_TYPE))
        .withColumn("success", col("ods_value") == col("vault_value"))
        .drop("value")
    )


def link_integrity(vault: Vault) -> DataFrame:
    """Count null and orphan references, and used and unused hub keys, per link and hub."""
    hubs = {
        hub.entity: vault.read(hub.table).select(hub.key).toDF("key")
        for hub in vault.model.hubs
    }
    hub_keys_df = union_with_label("hub_name", hubs).dropna().distinct()
    foreign_keys_by_link = {
        _link_name(link): vault.read(link.table).select(
            explode_rows(
                {"hub_name": hub, "key": col(f"{hub}_pk")} for hub in link.entities
            )
        )
        for link in vault.model.links
    }
    ref_count = col("count")
    in_hub = isnotnull("in_hub")
    usage_df = (
        union_with_label("link_name", foreign_keys_by_link)
        .groupBy("link_name", "hub_name", "key")
        .count()
        .join(hub_keys_df.withColumn("in_hub", lit(True)), ["hub_name", "key"], "left")
        .groupBy("link_name", "hub_name")
        .agg(
            F.sum(ref_count).alias("link_rows"),
            F.sum(when(isnull("key"), ref_count)).alias("null_refs"),
            F.sum(when(isnotnull("key") & ~in_hub, ref_count)).alias("orphan_refs"),
            count_if(in_hub).alias("used_keys"),
        )
    )
    link_hub_pairs = (
        {"link_name": _link_name(link), "hub_name": hub}
        for link in vault.model.links
        for hub in link.entities
    )
    return (
        literal_rows(vault.spark, link_hub_pairs)
        .join(usage_df, ["link_name", "hub_name"], "left")
        .join(
            hub_keys_df.groupBy("hub_name").agg(count("*").alias("hub_size")),
            "hub_name",
            "left",
        )
        .fillna(0)
        .select(
            *usage_df.columns,
            (col("hub_size") - col("used_keys")).alias("unused_keys"),
            (col("orphan_refs") == 0).alias("success"),
        )
    )


def satellite_integrity(vault: Vault) -> DataFrame:
    """Count each satellite's null and orphan references, and parent keys with and without rows.

    The audit runs eagerly, with enough tasks even if every stored row has a unique key.
    """
    parent_tables = {
        table.key: table.table for table in (*vault.model.links, *vault.model.hubs)
    }

    def audit_satellite(satellite: Satellite) -> DataFrame:
        key = satellite.parent
        parent_table = parent_tables[satellite.parent]
        child_count = col("rows")
        has_parent = col("stored")
        children_df = vault.read(satellite.table).select(
            key, lit(True).alias("is_child")
        )
        parents_df = (
            vault.read(parent_table).select(key, lit(False)).where(isnotnull(key))
        )
        per_key_df = (
            children_df.union(parents_df)
            .groupBy(key)
            .agg(
                count_if("is_child").alias("rows"), (~every("is_child")).alias("stored")
            )
        )
        orphan_count = total(when(isnotnull(key) & ~has_parent, child_count))
        return per_key_df.agg(
            lit(parent_table).alias("parent_name"),
            total(child_count).alias("satellite_rows"),
            total(when(isnull(key), child_count)).alias("null_refs"),
            orphan_count.alias("orphan_refs"),
            count_if(has_parent & (child_count > 0)).alias("described_keys"),
            count_if(child_count == 0).alias("undescribed_keys"),
            (orphan_count == 0).alias("success"),
        )

    satellites = [sat for sat in vault.model.satellites if sat.parent in parent_tables]
    audits = {sat.table: audit_satellite(sat) for sat in satellites}
    row_count = vault.most_rows(
        {*audits, *(parent_tables[sat.parent] for sat in satellites)}
    )
    with small_tasks(vault.spark, row_count):
        return checkpoint(union_with_label("satellite_name", audits))


def link_key_collisions(ods: Inputs, model: VaultModel) -> DataFrame:
    """Find link hash keys shared by different business key combinations.

    Collisions occur because the delimiter and null placeholder are not escaped. The hash input is
    ambiguous only if a component is null, blank or contains a character from either of them, so
    only those rows are shuffled.
    """

    def is_ambiguous(column: str, data_type: str) -> Column:
        value = col(column)
        if data_type != "string":
            return value.isNull()
        has_reserved_char = value.contains(DELIMITER[0]) | value.contains(
            NULL_PLACEHOLDER[0]
        )
        return value.isNull() | (trim(value) == "") | has_reserved_char

    def get_candidates(link: Link) -> DataFrame:
        columns = model.stage(link.stage).hashes[link.key]
        dtypes = dict(ods[link.stage].dtypes)
        conditions = (is_ambiguous(column, dtypes[column]) for column in columns)
        candidates_df = ods[link.stage].where(reduce(operator.or_, conditions))
        return candidates_df.select(
            hash_key(*columns).alias("link_pk"),
            array(*map(normalize, columns)).alias("parts"),
        )

    return (
        union_with_label(
            "link_name",
            {_link_name(link): get_candidates(link) for link in model.links},
        )
        .groupBy("link_name", "link_pk")
        .agg(
            count_distinct("parts").alias("combinations"),
            count("link_pk").alias("row_count"),
        )
        .where("combinations > 1 AND row_count > 0")
    )


def find_rows_dropped_by_link(
    link: Link, stage: Stage, staged_df: DataFrame
) -> DataFrame:
    """Return the staged rows that a link skips because their key was already loaded.

    The added `stored_year` column is the year covered by the load that inserted the key.
    """
    dropped_df = with_earlier_load(staged_df, stage, link.key).where(
        "earlier_load IS NOT NULL"
    )
    return dropped_df.withColumn("stored_year", load_year("earlier_load")).drop(
        "earlier_load"
    )
