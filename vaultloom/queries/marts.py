"""Reporting mart queries over all years of feed data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.years import ALL_YEARS
from vaultloom.marts import customers, finance, support, traffic
from vaultloom.queries.sql_parts import norm, with_shared_ctes
from vaultloom.queries.workspace import (
    RUN_YEAR,
    read_valid_feed,
    read_deduplicated_feed,
)
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, MASTER, read_inputs, select_valid_rows
from vaultloom.storage.year_table import YearPartitionedTable

_VOLUMES = """CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent,
    CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received"""


def mart_segment_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize yearly charges, payments, tickets and traffic per customer segment."""
    feeds = select_valid_rows(read_inputs(spark, data_dir, EVENT_FEEDS))
    summary_df = customers.yearly_segment_summary(feeds, MASTER.read(spark, data_dir))
    mart = YearPartitionedTable(
        spark, new_scratch_path(spark, "segment-year"), summary_df.schema
    )
    mart.replace(summary_df, ALL_YEARS)
    return mart.read()


MART_SEGMENT_YEAR_SQL = with_shared_ctes(f"""
    SELECT year, {norm("legal_type")} AS legal_type, {norm("district")} AS district,
        {norm("billing_mode")} AS billing_mode, is_vip, count(DISTINCT user_id) AS user_count,
        coalesce(sum(charge), 0) AS billed, coalesce(sum(receipt), 0) AS paid,
        count(start_time) AS ticket_count,
        CAST(coalesce(sum(bytes_sent), 0) + coalesce(sum(bytes_received), 0) AS BIGINT)
            AS traffic_bytes
    FROM (
        SELECT year, user_id, "sum" AS charge FROM billing
        UNION ALL BY NAME SELECT year, user_id, "sum" AS receipt FROM payment
        UNION ALL BY NAME SELECT year, user_id, start_time FROM issue
        UNION ALL BY NAME SELECT year, user_id, bytes_sent, bytes_received FROM traffic)
    LEFT JOIN mdm_user ON id = user_id
    GROUP BY 1, 2, 3, 4, 5
""")


def mart_user_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges, payments and the running balance per user and billing period."""
    charges, payments = (
        read_deduplicated_feed(spark, data_dir, feed) for feed in ("billing", "payment")
    )
    return finance.user_balances(charges, payments)


MART_USER_BALANCE_SQL = with_shared_ctes("""
    SELECT user_id, period AS billing_period, coalesce(sum(charge), 0) AS billed,
        coalesce(sum(receipt), 0) AS paid,
        sum(billed - paid) OVER (PARTITION BY user_id ORDER BY period) AS balance
    FROM (
        SELECT user_id, trim(billing_period, ' ') AS period, "sum" AS charge
        FROM billing WHERE copy_no = 1
        UNION ALL BY NAME
        SELECT user_id, trim(billing_period, ' ') AS period, "sum" AS receipt
        FROM payment WHERE copy_no = 1)
    WHERE user_id IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY user_id, period
""")


def mart_receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unpaid charges by aging bucket as of the end of 2020."""
    charges, payments = (
        read_deduplicated_feed(spark, data_dir, feed) for feed in ("billing", "payment")
    )
    return finance.receivables_aging(charges, payments, as_of=date(RUN_YEAR, 12, 31))


MART_RECEIVABLES_AGING_SQL = with_shared_ctes(
    """
    SELECT user_id, sum(owed) AS unpaid,
        coalesce(sum(owed) FILTER (age <= 30), 0) AS days_0_30,
        coalesce(sum(owed) FILTER (age BETWEEN 31 AND 90), 0) AS days_31_90,
        coalesce(sum(owed) FILTER (age BETWEEN 91 AND 365), 0) AS days_91_365,
        coalesce(sum(owed) FILTER (age > 365), 0) AS days_over_365,
        min(created_at) AS oldest_unpaid
    FROM charges WHERE owed > 0 GROUP BY user_id
    """,
    credits="""
        SELECT user_id, greatest(sum(amount), 0) AS credit
        FROM (
            SELECT user_id, "sum" AS amount FROM payment WHERE copy_no = 1 AND year <= 2020
            UNION ALL
            SELECT user_id, -"sum" FROM billing WHERE copy_no = 1 AND year <= 2020 AND "sum" < 0)
        GROUP BY user_id
    """,
    charges="""
        SELECT user_id, created_at, DATE '2020-12-31' - created_at AS age,
            least("sum", sum("sum") OVER oldest_first - coalesce(credit, 0)) AS owed
        FROM billing LEFT JOIN credits USING (user_id)
        WHERE copy_no = 1 AND year <= 2020 AND "sum" > 0 AND user_id IS NOT NULL
        WINDOW oldest_first AS (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING)
    """,
)


def mart_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and distinct users by year, month and device, including a grand total."""
    return traffic.traffic_rollup(read_valid_feed(spark, data_dir, "traffic"))


MART_TRAFFIC_ROLLUP_SQL = with_shared_ctes(f"""
    SELECT CASE grouping(year, month, device) WHEN 0 THEN 'device' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'total' END AS grain,
        year, month, device AS device_id, count(*) AS record_count,
        count(DISTINCT user_id) AS user_count, {_VOLUMES}
    FROM (SELECT *, CAST(month(event) AS INT) AS month, {norm("device_id")} AS device FROM traffic)
    GROUP BY ROLLUP (year, month, device) HAVING count(*) > 0
""")


def mart_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by traffic per district and year, with their share of its total."""
    return traffic.top_users(
        read_valid_feed(spark, data_dir, "traffic"), MASTER.read(spark, data_dir)
    )


MART_TOP_USERS_SQL = with_shared_ctes(f"""
    SELECT year, district,
        CAST(row_number() OVER (PARTITION BY year, district ORDER BY total_bytes DESC, user_id)
            AS INT) AS place,
        user_id, total_bytes,
        total_bytes / sum(total_bytes) OVER (PARTITION BY year, district) AS share
    FROM (
        SELECT year, {norm("district")} AS district, user_id,
            CAST(sum(greatest(bytes_sent, 0) + greatest(bytes_received, 0)) AS BIGINT)
                AS total_bytes
        FROM traffic LEFT JOIN mdm_user ON id = user_id
        WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
    WHERE total_bytes > 0 QUALIFY place <= 10
""")


def mart_traffic_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by year and tariff, using an as-of join to each user's last billed tariff."""
    usage, charges = (
        read_valid_feed(spark, data_dir, feed) for feed in ("traffic", "billing")
    )
    return traffic.traffic_by_tariff(usage, charges)


MART_TRAFFIC_BY_TARIFF_SQL = with_shared_ctes(f"""
    SELECT year, tariff, count(*) AS record_count, count(DISTINCT t.user_id) AS user_count,
        CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received
    FROM traffic AS t ASOF LEFT JOIN (
        SELECT user_id, created_at, max({norm("tariff")}) AS tariff
        FROM billing WHERE {norm("tariff")} IS NOT NULL GROUP BY ALL
    ) AS b ON t.user_id = b.user_id AND CAST(event AS DATE) >= created_at
    GROUP BY ALL
""")


def mart_traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's traffic, splitting on inactivity gaps longer than 30 minutes."""
    return traffic.traffic_sessions(read_valid_feed(spark, data_dir, "traffic"))


MART_TRAFFIC_SESSIONS_SQL = with_shared_ctes(f"""
    SELECT user_id, started_at, max(event) AS ended_at, count(*) AS record_count, {_VOLUMES}
    FROM (
        SELECT *, max(if(continues, NULL, event)) OVER (PARTITION BY user_id ORDER BY event)
            AS started_at
        FROM (
            SELECT *, epoch_ms(event) - epoch_ms(lag(event) OVER in_order) <= 1800000 AS continues
            FROM traffic WHERE user_id IS NOT NULL
            WINDOW in_order AS (PARTITION BY user_id ORDER BY event)))
    GROUP BY user_id, started_at
""")


def mart_issue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and resolution time statistics by year, service and title."""
    return support.issue_resolution(read_deduplicated_feed(spark, data_dir, "issue"))


MART_ISSUE_RESOLUTION_SQL = with_shared_ctes(f"""
    SELECT year, {norm("service")} AS service, {norm("title")} AS title, count(*) AS ticket_count,
        count(*) FILTER (end_time IS NULL) AS open_count,
        count(*) FILTER (end_time < start_time) AS reversed_count,
        avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
        quantile_cont(seconds, 0.9) AS p90_seconds
    FROM (
        SELECT *,
            if(end_time >= start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6, NULL)
                AS seconds
        FROM issue WHERE copy_no = 1)
    GROUP BY 1, 2, 3
""")


def mart_traffic_during_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's traffic over the intervals when their tickets were open."""
    issues, usage = (
        read_valid_feed(spark, data_dir, feed) for feed in ("issue", "traffic")
    )
    return support.traffic_during_issues(issues, usage)


MART_TRAFFIC_DURING_ISSUES_SQL = with_shared_ctes("""
    SELECT i.user_id, start_time, end_time, count(event) AS record_count,
        CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS bytes_received
    FROM (
        SELECT DISTINCT user_id, start_time, end_time FROM issue
        WHERE user_id IS NOT NULL AND end_time > start_time) AS i
    LEFT JOIN traffic AS t ON t.user_id = i.user_id AND event >= start_time AND event < end_time
    GROUP BY ALL
""")
