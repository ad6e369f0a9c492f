"""Queries that run the ODS loads and the user master data job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from vaultloom.functions.years import timestamp_literal, year_in
from vaultloom.jobs.master_data import UserMaster
from vaultloom.jobs.ods import Ods
from vaultloom.operators.frames import empty_frame
from vaultloom.quality.inventory import snapshot_yearly_row_counts
from vaultloom.queries.sql_parts import with_shared_ctes, union_all
from vaultloom.queries.workspace import RUN_TIME
from vaultloom.session import map_concurrently, new_scratch_path
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    FEEDS,
    MASTER,
    MASTER_EDITS,
    filter_landed_before,
    read_inputs,
)


def _create_ods(spark: SparkSession) -> Ods:
    return Ods(spark, new_scratch_path(spark, "ods"))


def _load_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    ods = _create_ods(spark)
    ods.reload(read_inputs(spark, data_dir, [feed]))
    return ods.read(feed)


def ods_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid ODS payments for all years, with exact amounts."""
    return _load_table(spark, data_dir, "payment")


ODS_PAYMENT_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM ods_payment")


def ods_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid ODS charges for all years, with exact amounts."""
    return _load_table(spark, data_dir, "billing")


ODS_BILLING_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM ods_billing")


def ods_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid ODS tickets for all years, with numeric user IDs."""
    return _load_table(spark, data_dir, "issue")


ODS_ISSUE_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM ods_issue")


def ods_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid ODS traffic for all years, with second-precision timestamps."""
    return _load_table(spark, data_dir, "traffic")


ODS_TRAFFIC_SQL = with_shared_ctes("SELECT * EXCLUDE (landed_at) FROM ods_traffic")


def ods_mdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the ODS master records, partitioned by registration year."""
    ods = _create_ods(spark)
    ods.reload_table("mdm", MASTER.read_from(spark, MASTER.path(data_dir)))
    return ods.read("mdm")


ODS_MDM_SQL = with_shared_ctes("SELECT * FROM ods_mdm")


def reload_late_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly ODS row counts before and after loading data that arrived after 2020."""
    ods = _create_ods(spark)
    inputs = read_inputs(spark, data_dir, EVENT_FEEDS)

    def count_rows(column: str) -> DataFrame:
        return snapshot_yearly_row_counts(
            {feed: ods.read(feed) for feed in inputs}, "feed", column
        )

    ods.reload(filter_landed_before(inputs, RUN_TIME))
    before_df = count_rows("rows_before")
    reloaded_years = ods.reload_late_years(inputs, since=RUN_TIME)
    reloaded_flags = (
        when(col("feed") == feed, year_in("year", years))
        for feed, years in reloaded_years.items()
    )
    report = before_df.join(count_rows("rows_after"), ["feed", "year"], "right").fillna(
        0
    )
    return report.withColumn("reloaded", coalesce(*reloaded_flags))


RELOAD_LATE_YEARS_SQL = with_shared_ctes(f"""
    SELECT feed, year, count(*) FILTER (landed_at < '2021-01-01') AS rows_before,
        count(*) AS rows_after, rows_after > rows_before AS reloaded
    FROM ({union_all(f"SELECT '{f}' AS feed, year, landed_at FROM ods_{f}" for f in EVENT_FEEDS)})
    GROUP BY feed, year
""")


def delete_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ODS rows by year before and after deleting 2013 and reloading 2014 from empty input."""
    ods = _create_ods(spark)
    inputs = read_inputs(spark, data_dir)

    def count_rows(column: str) -> DataFrame:
        tables = {f"ods_{feed}": ods.read(feed) for feed in inputs}
        return snapshot_yearly_row_counts(tables, "table_name", column)

    ods.reload(inputs)
    before_df = count_rows("rows_before")
    map_concurrently(spark, lambda feed: ods.delete_year(feed, 2013), inputs)
    ods.reload(
        {feed: empty_frame(spark, FEEDS[feed].schema) for feed in inputs}, [2014]
    )
    return before_df.join(
        count_rows("rows_after"), ["table_name", "year"], "left"
    ).fillna(0)


DELETE_YEAR_SQL = with_shared_ctes(f"""
    SELECT table_name, year, count(*) AS rows_before,
        count(*) FILTER (year NOT IN (2013, 2014)) AS rows_after
    FROM ({union_all(f"SELECT 'ods_{f}' AS table_name, year FROM ods_{f}" for f in FEEDS)})
    GROUP BY ALL
""")


def mdm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all edits out of order (pre-2018 last) and return the user master table."""
    master = UserMaster(spark, new_scratch_path(spark, "master"))
    master.add_records(MASTER.read(spark, data_dir))
    edits = MASTER_EDITS.read(spark, data_dir)
    is_recent = col("edited_at") >= timestamp_literal(datetime(2018, 1, 1))
    for batch_filter in (is_recent, ~is_recent):
        master.apply_edits(edits.where(batch_filter))
    return master.read()


MDM_UPSERT_SQL = """
    SELECT * EXCLUDE (edit_id, is_deleted) FROM mdm_user_edit
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
        AND NOT is_deleted
    UNION ALL
    SELECT *, NULL FROM mdm_user WHERE id NOT IN (SELECT id FROM mdm_user_edit)
"""
