"""Queries that run the data lake job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.lake import USER_TRAFFIC_MART, Lake
from vaultloom.plans.layouts import LAKE_YEARS
from vaultloom.quality.inventory import lake_control_totals
from vaultloom.queries.sql_parts import with_shared_ctes
from vaultloom.queries.workspace import RUN_TIME, RUN_YEAR
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    FEEDS,
    filter_landed_before,
    read_inputs,
)


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _load_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    lake = _create_lake(spark)
    lake.load_feed(feed, FEEDS[feed].read(spark, data_dir))
    return lake.read(f"ods_{feed}")


def lake_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lake billing table for all years, with integer amounts."""
    return _load_table(spark, data_dir, "billing")


LAKE_BILLING_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM lake_billing")


def lake_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lake support ticket table for all years."""
    return _load_table(spark, data_dir, "issue")


LAKE_ISSUE_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM lake_issue")


def lake_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lake payment table for all years, with integer amounts."""
    return _load_table(spark, data_dir, "payment")


LAKE_PAYMENT_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM lake_payment")


def lake_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the lake traffic table for all years, with millisecond timestamps."""
    return _load_table(spark, data_dir, "traffic")


LAKE_TRAFFIC_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM lake_traffic")


def mart_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max, min and mean bytes received per user and year from the lake traffic table."""
    lake = _create_lake(spark)
    lake.load(read_inputs(spark, data_dir, ["traffic"]))
    return lake.read(USER_TRAFFIC_MART)


MART_USER_TRAFFIC_SQL = with_shared_ctes("""
    SELECT user_id, max(bytes_received) AS max_received, min(bytes_received) AS min_received,
        avg(bytes_received) AS avg_received, year
    FROM lake_traffic GROUP BY year, user_id
""")


def _control_totals_sql(predicate: str) -> str:
    return with_shared_ctes(f"""
        SELECT table_name, year, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
            CAST(sum(value) AS BIGINT) AS total
        FROM (
            SELECT 'ods_billing', year, user_id, "sum" FROM lake_billing WHERE {predicate}
            UNION ALL
            SELECT 'ods_payment', year, user_id, "sum" FROM lake_payment WHERE {predicate}
            UNION ALL
            SELECT 'ods_issue', year, user_id, NULL FROM lake_issue WHERE {predicate}
            UNION ALL
            SELECT 'ods_traffic', year, user_id, bytes_received FROM lake_traffic WHERE {predicate}
            UNION ALL
            SELECT 'dm_user_traffic', year, user_id, max(bytes_received) FROM lake_traffic
            WHERE {predicate} GROUP BY year, user_id
        ) AS lake (table_name, year, user_id, value)
        GROUP BY ALL
    """)


def job_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake as of the end of 2020, reload 2020 with late data and return control totals."""
    lake = _create_lake(spark)
    inputs = read_inputs(spark, data_dir, EVENT_FEEDS)
    lake.load(filter_landed_before(inputs, RUN_TIME))
    lake.load_year(inputs, RUN_YEAR)
    return lake_control_totals(lake)


JOB_LAKE_SQL = _control_totals_sql("year = 2020 OR landed_at < '2021-01-01'")


def job_lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all lake years in a single load and return control totals."""
    lake = _create_lake(spark)
    lake.load(read_inputs(spark, data_dir, EVENT_FEEDS), LAKE_YEARS)
    return lake_control_totals(lake)


JOB_LAKE_BACKFILL_SQL = _control_totals_sql("true")
