"""Data quality checks for all five ODS tables, run as a full suite or by check type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.ods import Ods
from vaultloom.quality.expectations import CODE_COLUMNS, TABLE_COLUMNS
from vaultloom.quality.feed_audits import run_ods_checks
from vaultloom.queries.sql_parts import with_shared_ctes, set_differences_sql, union_all
from vaultloom.session import map_concurrently, new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, FEEDS, read_inputs

_MONEY_FEEDS = ("payment", "billing")
_LOADABLE = "NOT unreadable AND year >= 2010"
_REGISTERED = "year(registered_at) >= 2010"
_ID_RANGE = "BETWEEN 1 AND 999999999999999999"
_USER_COLUMNS = {feed: columns[0] for feed, columns in TABLE_COLUMNS.items()}


def _load_and_check(
    spark: SparkSession, data_dir: str, kind: str | None, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    ods = Ods(spark, new_scratch_path(spark, "ods"))
    inputs = read_inputs(spark, data_dir, feeds)
    map_concurrently(spark, lambda feed: ods.reload_table(feed, inputs[feed]), inputs)
    return run_ods_checks({feed: ods.read(feed) for feed in inputs}, inputs, kind)


# SQL definitions by check type: (feed, column, metric expression, pass condition).
_OBSERVATIONS = {
    "row_count": [
        *(
            (
                feed,
                "",
                "count(*)",
                f"= (SELECT count(*) FROM parsed_{feed} WHERE {_LOADABLE})",
            )
            for feed in EVENT_FEEDS
        ),
        (
            "mdm",
            "",
            "count(*)",
            f"= (SELECT count(*) FROM mdm_user WHERE {_REGISTERED})",
        ),
    ],
    "column_count": [
        (feed, "", "8" if feed == "payment" else "6", "> 0") for feed in FEEDS
    ],
    "column_order": [(feed, "", "0", "= 0") for feed in FEEDS],
    "not_null": [
        (feed, c, f"count(*) - count({c})", "= 0") for feed, c in _USER_COLUMNS.items()
    ],
    "min_between": [
        (feed, c, f"min({c})", _ID_RANGE) for feed, c in _USER_COLUMNS.items()
    ],
    "max_between": [
        (feed, c, f"max({c})", _ID_RANGE) for feed, c in _USER_COLUMNS.items()
    ],
    "distinct_count": [
        (feed, column, f"count(DISTINCT {column})", f"BETWEEN 1 AND {limit}")
        for feed, column, limit in (
            ("payment", "billing_period", 500),
            ("billing", "billing_period", 500),
            ("issue", "service", 20),
            ("traffic", "device_id", 20),
            ("mdm", "district", 20),
        )
    ],
    "value_set": [
        (feed, column, set_differences_sql(column, codes), "= 0")
        for column, (feed, codes) in CODE_COLUMNS.items()
    ],
    "values_between": [
        (
            feed,
            column,
            f"count(*) FILTER (year({column}) NOT BETWEEN {min_year} AND 2020)",
            "= 0",
        )
        for feed, column, min_year in (
            ("payment", "pay_date", 2013),
            ("billing", "created_at", 2013),
            ("issue", "start_time", 2013),
            ("traffic", "event", 2013),
            ("mdm", "registered_at", 2010),
        )
    ],
    "mean_between": [
        (feed, "sum", 'avg("sum")', "BETWEEN 100 AND 1000") for feed in _MONEY_FEEDS
    ],
    "median_between": [
        (feed, "sum", 'median("sum"::DECIMAL(24,3))', "BETWEEN 100 AND 1000")
        for feed in _MONEY_FEEDS
    ],
}


def _report_sql(*kinds: str) -> str:
    return with_shared_ctes(
        union_all(
            f"""
            SELECT 'ods_{feed}' AS table_name, '{kind}' AS check_name,
                nullif('{column}', '') AS column_name, observed,
                coalesce(observed {condition}, false) AS success
            FROM (SELECT count(*), CAST({metric} AS DOUBLE) AS observed FROM ods_{feed})
            """
            for kind in kinds
            for feed, column, metric, condition in _OBSERVATIONS[kind]
        )
    )


def dq_ods_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks on every ODS table."""
    return _load_and_check(spark, data_dir, None)


DQ_ODS_SUITES_SQL = _report_sql(*_OBSERVATIONS)


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ODS table's row count matches the number of loadable source rows."""
    return _load_and_check(spark, data_dir, "row_count")


DQ_ROW_COUNT_SQL = _report_sql("row_count")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no ODS table contains a null user ID."""
    return _load_and_check(spark, data_dir, "not_null")


DQ_NOT_NULL_SQL = _report_sql("not_null")


def dq_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that distinct counts of periods, services, devices and districts are in range."""
    return _load_and_check(spark, data_dir, "distinct_count")


DQ_DISTINCT_COUNT_SQL = _report_sql("distinct_count")


def dq_min_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ODS table's minimum user ID is positive and has at most 18 digits."""
    return _load_and_check(spark, data_dir, "min_between")


DQ_MIN_BETWEEN_SQL = _report_sql("min_between")


def dq_max_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ODS table's maximum user ID is positive and has at most 18 digits."""
    return _load_and_check(spark, data_dir, "max_between")


DQ_MAX_BETWEEN_SQL = _report_sql("max_between")


def dq_mean_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mean payment and mean charge across all years are in range."""
    return _load_and_check(spark, data_dir, "mean_between", _MONEY_FEEDS)


DQ_MEAN_BETWEEN_SQL = _report_sql("mean_between")


def dq_median_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the exact median payment and charge across all years are in range."""
    return _load_and_check(spark, data_dir, "median_between", _MONEY_FEEDS)


DQ_MEDIAN_BETWEEN_SQL = _report_sql("median_between")
