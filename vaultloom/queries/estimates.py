"""Approximate checks and ML models. Most are evaluated on accuracy rather than exact output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vaultloom.learning import (
    anomalies,
    churn,
    issue_titles,
    usage_segments,
    volume_bounds,
)
from vaultloom.operators.frames import union_with_label
from vaultloom.quality import sketches
from vaultloom.queries.sql_parts import with_shared_ctes
from vaultloom.queries.workspace import RUN_YEAR, read_ods_feeds, read_valid_feed
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, MASTER, read_inputs, select_valid_rows


def approx_distinct_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the high-cardinality columns by year."""
    columns = {
        "payment": ["user_id", "pay_doc_num", "account", "phone"],
        "traffic": ["user_id", "device_ip_addr"],
    }
    return sketches.distinct_estimates(
        read_ods_feeds(spark, data_dir, columns), columns
    )


def approx_median_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles of amounts and download volumes by year."""
    measures = {"payment": "sum", "billing": "sum", "traffic": "bytes_received"}
    return sketches.quantile_estimates(
        read_ods_feeds(spark, data_dir, measures), measures
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing-12-month active users using only stored monthly sketches."""
    user_sketches = sketches.ActiveUserSketches(
        spark, new_scratch_path(spark, "active-users")
    )
    user_sketches.summarize(read_valid_feed(spark, data_dir, "traffic"))
    return user_sketches.estimate()


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user IDs, phones and IP addresses that occur in about 1% or more of a raw feed."""
    columns = {
        "payment": ["user_id", "phone"],
        "traffic": ["user_id", "device_ip_addr"],
    }
    inputs = read_inputs(spark, data_dir, columns)
    hot_keys = {
        feed: sketches.find_heavy_hitters(df, columns[feed])
        for feed, df in inputs.items()
    }
    return union_with_label("feed", hot_keys)


def learn_quality_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed's monthly row count since 2014 against the prior 12 months' trend."""
    feeds = select_valid_rows(read_inputs(spark, data_dir, EVENT_FEEDS))
    return volume_bounds.check_volume_trends(feeds, first_month=date(2014, 1, 1))


LEARN_QUALITY_BOUNDS_SQL = with_shared_ctes(
    """
    SELECT feed, month_start, row_count, round(intercept, 4) AS expected,
        round(3 * sqrt(sum(pow(y - intercept - slope * x, 2)) / 10), 4) AS margin,
        round(abs(row_count - expected) - margin, 4) <= 0.5 AS success
    FROM history GROUP BY feed, month_start, row_count, intercept
    """,
    counts="""
        SELECT feed, CAST(date_trunc('month', time) AS DATE) AS month_start, count(*) AS n
        FROM (
            SELECT 'payment' AS feed, pay_date AS time FROM payment
            UNION ALL SELECT 'billing', created_at FROM billing
            UNION ALL SELECT 'issue', start_time FROM issue
            UNION ALL SELECT 'traffic', event FROM traffic)
        GROUP BY ALL
    """,
    months="""
        SELECT feed, month_start, coalesce(n, 0) AS row_count,
            year(month_start) * 12 + month(month_start) AS month_no
        FROM (
            SELECT feed, CAST(
                unnest(generate_series(DATE '2013-01-01', max(month_start), INTERVAL 1 MONTH))
                AS DATE) AS month_start
            FROM counts GROUP BY feed)
        LEFT JOIN counts USING (feed, month_start)
    """,
    history="""
        SELECT m.feed, m.month_start, m.row_count, x, earlier.row_count AS y,
            regr_slope(y, x) OVER fit AS slope, regr_intercept(y, x) OVER fit AS intercept
        FROM (SELECT *, unnest(range(-12, 0)) AS x FROM months) AS m
        JOIN months AS earlier ON earlier.feed = m.feed AND earlier.month_no = m.month_no + x
        WHERE m.month_start >= '2014-01-01'
        WINDOW fit AS (PARTITION BY m.feed, m.month_start)
    """,
)


def learn_user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability and actual outcome for users billed in December 2019."""
    feeds = select_valid_rows(read_inputs(spark, data_dir, EVENT_FEEDS))
    model_path = new_scratch_path(spark, "churn-model")
    return churn.score_churn(
        feeds, MASTER.read(spark, data_dir), RUN_YEAR - 1, model_path
    )


def learn_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by download volume, upload volume and time of use."""
    return usage_segments.cluster_users_by_usage(
        read_valid_feed(spark, data_dir, "traffic")
    )


def learn_issue_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict titles for tickets from 2020 onward and earlier ones with no recognized title."""
    train_df, scoring_df = issue_titles.split_by_year(
        read_valid_feed(spark, data_dir, "issue"), RUN_YEAR
    )
    tickets = scoring_df.select("user_id", "start_time", "description", "title")
    return issue_titles.predict_titles(
        issue_titles.train_title_model(train_df), tickets
    )


def learn_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a user's traffic suggests a faulty counter, hijacking or resale."""
    usage = read_valid_feed(spark, data_dir, "traffic")
    return anomalies.detect_traffic_anomalies(usage, MASTER.read(spark, data_dir))
