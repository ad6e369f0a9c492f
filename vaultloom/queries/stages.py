"""Queries that stage each feed from its persisted ODS table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.ods import Ods
from vaultloom.operators.frames import union_by_name
from vaultloom.operators.staging import published, stage
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.plans.telecom import WAREHOUSE_MODEL
from vaultloom.queries.sql_parts import with_shared_ctes
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import FEEDS


def _stage_all_years(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stage the latest year through its view and all earlier years in a single projection."""
    ods = Ods(spark, new_scratch_path(spark, "ods"))
    spec = WAREHOUSE_MODEL.stage(feed)
    ods.reload_table(feed, FEEDS[feed].read(spark, data_dir))
    latest_year = max(ods.table(feed).years(), default=WAREHOUSE_YEARS[0])
    prior_years_df = stage(ods.read(feed, range(WAREHOUSE_YEARS[0], latest_year)), spec)
    with published(
        {feed: stage(ods.read(feed, [latest_year]), spec)}, [latest_year]
    ) as views:
        return union_by_name([prior_years_df, views[feed]])


def stage_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payments with their business keys, hash keys, hashdiffs and audit columns."""
    return _stage_all_years(spark, data_dir, "payment")


STAGE_PAYMENT_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (year, landed_at) FROM staged_payment"
)


def stage_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage charges with their business keys, hash keys and audit columns."""
    return _stage_all_years(spark, data_dir, "billing")


STAGE_BILLING_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (year, landed_at) FROM staged_billing"
)


def stage_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage support tickets with their business keys, hash keys, hashdiff and audit columns."""
    return _stage_all_years(spark, data_dir, "issue")


STAGE_ISSUE_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (year, landed_at) FROM staged_issue"
)


def stage_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage usage records with their business keys, hash keys, hashdiff and audit columns."""
    return _stage_all_years(spark, data_dir, "traffic")


STAGE_TRAFFIC_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (year, landed_at) FROM staged_traffic"
)


def stage_mdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage master data records with their hash key, hashdiff and audit columns."""
    return _stage_all_years(spark, data_dir, "mdm")


STAGE_MDM_SQL = with_shared_ctes("SELECT * EXCLUDE (year) FROM staged_mdm")
