"""Queries that replay the feeds' full delivery history through the streaming jobs.

Each job is stopped twice during the replay and resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from vaultloom.plans.telecom import HUB_USER, LINK_USER_ACCOUNT
from vaultloom.queries.dimensions import DEVICE_ADDRESSES
from vaultloom.queries.lake import LAKE_TRAFFIC_SQL
from vaultloom.queries.sql_parts import norm, with_shared_ctes, union_all
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, read_inputs
from vaultloom.streaming import payments, traffic
from vaultloom.streaming.base import StreamJob
from vaultloom.streaming.replay import replay
from vaultloom.streaming.vault import USER_ACCOUNT_MODEL, USER_HUB_MODEL, VaultStream

Job = TypeVar("Job", bound=StreamJob)

PAUSES = datetime(2016, 7, 1), datetime(2019, 1, 1)

_BATCH_NO = "(landed_at >= '2016-07-01')::INT + (landed_at >= '2019-01-01')::INT"


def _run_replay(
    job_type: type[Job], spark: SparkSession, data_dir: str, *arguments: object
) -> Job:
    scratch_dir = new_scratch_path(spark, "stream")
    job = job_type(spark, f"{scratch_dir}/tables", *arguments)
    replay(
        job, read_inputs(spark, data_dir, job.feeds), f"{scratch_dir}/landing", PAUSES
    )
    return job


def stream_lake_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake traffic table built by streaming ingestion."""
    return _run_replay(traffic.LakeTrafficStream, spark, data_dir).read()


STREAM_LAKE_TRAFFIC_SQL = LAKE_TRAFFIC_SQL


def stream_mart_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user traffic mart, updated incrementally as records arrive."""
    return _run_replay(traffic.UserTrafficStream, spark, data_dir).read()


STREAM_MART_USER_TRAFFIC_SQL = with_shared_ctes("""
    SELECT year, user_id, count(*) AS record_count, max(bytes_received) AS max_received,
        min(bytes_received) AS min_received, avg(bytes_received) AS avg_received
    FROM lake_traffic GROUP BY ALL
""")


def stream_device_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest IP address per user and device, handling out-of-order records."""
    return _run_replay(traffic.CurrentAddressStream, spark, data_dir).read()


STREAM_DEVICE_CURRENT_SQL = with_shared_ctes(f"""
    SELECT user_id, device_id,
        last(device_ip_addr ORDER BY event, device_ip_addr) AS device_ip_addr,
        min(event) AS first_seen, max(event) AS last_seen
    FROM ({DEVICE_ADDRESSES}) GROUP BY ALL
""")


def stream_device_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per device, counting records over three days late separately."""
    return _run_replay(traffic.DeviceDailyStream, spark, data_dir).read()


STREAM_DEVICE_DAILY_SQL = with_shared_ctes(f"""
    SELECT CAST(event AS DATE) AS event_day, {norm("device_id")} AS device_id,
        count(*) FILTER (NOT late) AS record_count,
        CAST(coalesce(sum(bytes_sent) FILTER (NOT late), 0) AS BIGINT) AS bytes_sent,
        CAST(coalesce(sum(bytes_received) FILTER (NOT late), 0) AS BIGINT) AS bytes_received,
        count(*) FILTER (late) AS late_count
    FROM (SELECT *, landed_at > event + INTERVAL 72 HOUR AS late FROM traffic) GROUP BY 1, 2
""")


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments, deduplicated across redeliveries."""
    return _run_replay(payments.PaymentDedupStream, spark, data_dir).read()


STREAM_PAYMENT_DEDUP_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (year, landed_at, copy_no) FROM payment WHERE copy_no = 1"
)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment data quality check results by delivery date."""
    return _run_replay(payments.PaymentQualityStream, spark, data_dir).read()


STREAM_QUALITY_MONITOR_SQL = with_shared_ctes("""
    SELECT CAST(landed_at AS DATE) AS landed_on, count(*) AS row_count,
        count(*) FILTER (unsound) AS unsound_count,
        count(*) FILTER (user_id IS NULL) AS null_user_count,
        count(*) FILTER (bad_type) AS bad_type_count,
        count(*) FILTER (out_of_range) AS out_of_range_count,
        count(*) FILTER (unsound OR user_id IS NULL OR bad_type OR out_of_range) AS failed_count,
        failed_count = 0 AS success
    FROM (
        SELECT *, unreadable OR year IS NULL AS unsound,
            pay_doc_type NOT IN ('MASTER', 'MIR', 'VISA') AS bad_type,
            year NOT BETWEEN 2013 AND 2020 AS out_of_range
        FROM parsed_payment)
    GROUP BY 1
""")


def stream_bill_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bill to the payments within its matching window and flag whether it is settled."""
    return _run_replay(payments.BillMatchStream, spark, data_dir).read()


STREAM_BILL_PAYMENT_MATCH_SQL = with_shared_ctes(f"""
    SELECT b.user_id, period AS billing_period, billed_on, billed, count("sum") AS payment_count,
        coalesce(sum("sum"), 0) AS paid, paid >= billed AS settled
    FROM (
        SELECT user_id, {norm("billing_period")} AS period, created_at AS billed_on,
            sum("sum") AS billed
        FROM billing WHERE user_id IS NOT NULL AND period IS NOT NULL AND "sum" IS NOT NULL
        GROUP BY ALL) AS b
    LEFT JOIN payment AS p ON p.user_id = b.user_id AND {norm("p.billing_period")} = period
        AND pay_date BETWEEN billed_on - 31 AND billed_on + 45
    GROUP BY 1, 2, 3, 4
""")


def stream_hub_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user hub, with each user inserted when first seen in any of the four feeds."""
    job = _run_replay(VaultStream, spark, data_dir, USER_HUB_MODEL)
    return job.vault.read(HUB_USER.table).drop("load_date")


STREAM_HUB_USER_SQL = with_shared_ctes(
    f"""
    SELECT user_pk, user_key, record_source FROM sightings WHERE user_pk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pk ORDER BY {_BATCH_NO}, n) = 1
    """,
    sightings=union_all(
        f"SELECT user_pk, user_key, record_source, landed_at, {i} AS n FROM staged_{feed}"
        for i, feed in enumerate(EVENT_FEEDS)
    ),
)


def stream_link_user_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-account link, loaded after its hubs as payments arrive."""
    job = _run_replay(VaultStream, spark, data_dir, USER_ACCOUNT_MODEL)
    return job.vault.read(LINK_USER_ACCOUNT.table).drop("load_date")


STREAM_LINK_USER_ACCOUNT_SQL = with_shared_ctes("""
    SELECT DISTINCT user_account_pk, user_pk, nullif(account_pk, md5('^^')) AS account_pk,
        record_source
    FROM staged_payment WHERE user_account_pk IS NOT NULL
""")


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and key counts for all seventeen vault tables, with one load per micro-batch."""
    return _run_replay(VaultStream, spark, data_dir).read()
