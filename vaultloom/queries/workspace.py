"""Shared query helpers for reading inputs and building vaults in scratch directories."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.ods import build_ods_inputs, build_ods_rows
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import materialize_typed_inputs
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.plans.model import VaultModel, VaultTable
from vaultloom.plans.telecom import WAREHOUSE_MODEL
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import FEEDS, Inputs, read_inputs, deduplicate_raw

# All single-year queries use the last full year and its scheduled load time.
RUN_YEAR = 2020
RUN_TIME = datetime(2021, 1, 1)


def read_valid_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's valid, typed rows for all years."""
    return FEEDS[feed].sound(FEEDS[feed].read(spark, data_dir))


def read_deduplicated_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed like `read_valid_feed`, but deduplicate redelivered rows first."""
    return FEEDS[feed].sound(deduplicate_raw(FEEDS[feed].read(spark, data_dir)))


def read_ods_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return a feed's ODS rows without writing them to storage."""
    return build_ods_rows(feed, FEEDS[feed].read(spark, data_dir))


def read_ods_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> Inputs:
    """Return the ODS rows of several feeds, keyed by feed name; see `read_ods_feed`."""
    return build_ods_inputs(read_inputs(spark, data_dir, feeds))


def build_vault(
    spark: SparkSession,
    data_dir: str,
    *tables: VaultTable,
    model: VaultModel = WAREHOUSE_MODEL,
    years: range = WAREHOUSE_YEARS,
) -> Vault:
    """Build a new vault with only the given `tables` of `model` and load all `years`."""
    model = model.only(*(table.table for table in tables))
    return build_vault_with_sources(spark, data_dir, model, years)[0]


def build_vault_with_sources(
    spark: SparkSession,
    data_dir: str,
    model: VaultModel,
    years: range = WAREHOUSE_YEARS,
) -> tuple[Vault, Inputs]:
    """Load `years` into a new vault of `model`; return it with its materialized typed inputs."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), model)
    sources = materialize_typed_inputs(
        model, read_inputs(spark, data_dir, model.stage_names), years
    )
    vault.load(sources, years)
    return vault, sources
