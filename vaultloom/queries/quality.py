"""Queries that run the data quality checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.jobs.ods import build_ods_rows
from vaultloom.operators.frames import union_with_label
from vaultloom.operators.staging import stage
from vaultloom.plans.telecom import (
    HUB_DEVICE,
    HUB_USER,
    LINK_PAYMENT,
    LINK_USER_SERVICE,
    PAYMENT_STAGE,
    WAREHOUSE_MODEL,
)
from vaultloom.quality import expectations, feed_audits, vault_audits
from vaultloom.quality.checks import run_checks
from vaultloom.queries.sql_parts import hash_key_sql, norm, with_shared_ctes, union_all
from vaultloom.queries.vault_tables import WAREHOUSE_TABLES
from vaultloom.queries.workspace import (
    build_vault,
    read_ods_feed,
    read_ods_feeds,
    read_valid_feed,
    build_vault_with_sources,
)
from vaultloom.session import map_concurrently, new_scratch_path
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    MASTER,
    PAYMENT,
    read_inputs,
    select_valid_rows,
)
from vaultloom.storage.folders import write_and_read_parquet


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven check types on the payment ODS table and return the persisted report."""
    raw_df = PAYMENT.read(spark, data_dir)
    suite = expectations.ods_suite(
        "payment", raw_df.count(), expectations.SHORT_USER_ID_BOUNDS
    )
    report = run_checks(build_ods_rows("payment", raw_df).drop("year"), suite)
    return write_and_read_parquet(report, new_scratch_path(spark, "check-report")).drop(
        "column_name"
    )


DQ_SUITE_SQL = with_shared_ctes(
    """
    SELECT check_name, CAST(observed AS DOUBLE) AS observed,
        coalesce(observed BETWEEN low AND high, false) AS success
    FROM (VALUES
        ('row_count', CAST((SELECT count(*) FROM checked) AS DOUBLE),
            (SELECT count(*) FROM stg_payment), (SELECT count(*) FROM stg_payment)),
        ('column_count', 8, 8, 8),
        ('column_order', 0, 0, 0),
        ('not_null', (SELECT count(*) FROM checked WHERE user_id IS NULL), 0, 0),
        ('distinct_count', (SELECT count(DISTINCT billing_period) FROM checked), 1, 500),
        ('value_set', (
            SELECT count(*)
            FROM ((FROM found EXCEPT FROM listed) UNION (FROM listed EXCEPT FROM found))
        ), 0, 0),
        ('values_between', (
            SELECT count(*) FROM checked WHERE pay_date NOT BETWEEN '2013-01-01' AND '2020-12-31'
        ), 0, 0),
        ('min_between', (SELECT min(user_id) FROM checked), 1, 2147483647),
        ('max_between', (SELECT max(user_id) FROM checked), 1, 2147483647),
        ('mean_between', (SELECT avg("sum") FROM checked), 100, 1000),
        ('median_between', (SELECT median(CAST("sum" AS DECIMAL(24,3))) FROM checked), 100, 1000)
    ) AS checks (check_name, observed, low, high)
    """,
    checked="FROM ods_payment",
    found="SELECT pay_doc_type FROM checked WHERE pay_doc_type IS NOT NULL",
    listed="SELECT unnest(['MASTER', 'MIR', 'VISA'])",
)


def dq_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by load outcome and persist the rejected rows with their rejection reason."""
    inputs = read_inputs(spark, data_dir, EVENT_FEEDS)
    rejects_dir = new_scratch_path(spark, "not-loaded")

    def write_rejected_rows(feed: str) -> None:
        write_and_read_parquet(
            feed_audits.get_rejected_rows(feed, inputs[feed]), f"{rejects_dir}/{feed}"
        )

    map_concurrently(spark, write_rejected_rows, inputs)
    return feed_audits.row_accounting(inputs)


DQ_ROW_ACCOUNTING_SQL = with_shared_ctes(union_all(f"""
        SELECT '{feed}' AS feed, outcome, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
            count(copies) AS distinct_rows
        FROM unnest(['unreadable', 'undated', 'too_early', 'loaded']) AS outcomes (outcome)
        LEFT JOIN (SELECT * EXCLUDE (landed_at), count(*) AS copies FROM parsed_{feed} GROUP BY ALL)
            ON outcome = CASE WHEN unreadable THEN 'unreadable' WHEN year IS NULL THEN 'undated'
                WHEN year < 2010 THEN 'too_early' ELSE 'loaded' END
        GROUP BY outcome
        """ for feed in EVENT_FEEDS))


def dq_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's delivery lag and the number of rows each scheduled yearly load misses."""
    return feed_audits.delivery_lag(read_inputs(spark, data_dir, EVENT_FEEDS))


DQ_DELIVERY_LAG_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{feed}' AS feed, year, count(*) AS row_count,
            count(*) FILTER (lag > 3) AS over_3_days, count(*) FILTER (lag > 30) AS over_30_days,
            count(*) FILTER (lag > 365) AS over_365_days,
            count(*) FILTER (landed_at >= load_date) AS missed_rows, max(landed_at) AS complete_at
        FROM (SELECT *, landed_at::DATE - {date_column}::DATE AS lag FROM staged_{feed}) GROUP BY year
        """
        for feed, date_column in zip(
            EVENT_FEEDS, ("pay_date", "created_at", "start_time", "event")
        )
    )
)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null and distinct counts of every ODS column.

    A code column's distinct count must not exceed its number of allowed values.
    """
    distinct_limits = {
        column: len(codes) for column, (_, codes) in expectations.CODE_COLUMNS.items()
    }
    profiles = {
        f"ods_{feed}": feed_audits.column_profile(df.drop("year"), distinct_limits)
        for feed, df in read_ods_feeds(spark, data_dir).items()
    }
    return union_with_label("table_name", profiles)


DQ_COLUMN_PROFILE_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT 'ods_{feed}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count("{column}") AS null_count, null_count = 0 AS not_null_ok,
            count(DISTINCT "{column}") AS distinct_count,
            distinct_count BETWEEN 1 AND CASE '{column}' WHEN 'pay_doc_type' THEN 3
                WHEN 'title' THEN 3 WHEN 'tariff' THEN 4 WHEN 'device_id' THEN 9
                ELSE distinct_count END AS distinct_ok
        FROM ods_{feed}
        """
        for feed, columns in expectations.TABLE_COLUMNS.items()
        for column in columns
    )
)


def dq_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected, unexpected and missing values of the four code columns."""
    tables = read_ods_feeds(spark, data_dir, EVENT_FEEDS)
    return feed_audits.code_report(tables, expectations.CODE_COLUMNS)


DQ_VALUE_SET_SQL = with_shared_ctes(
    """
    SELECT column_name, code, coalesce(n, 0) AS row_count,
        CASE WHEN listed.code IS NULL THEN 'unexpected' WHEN n IS NULL THEN 'missing'
            ELSE 'expected' END AS status,
        bool_and(status = 'expected') OVER (PARTITION BY column_name) AS success
    FROM (FROM found WHERE code IS NOT NULL) FULL JOIN listed USING (column_name, code)
    """,
    found="""
        SELECT 'pay_doc_type' AS column_name, pay_doc_type AS code, count(*) AS n
        FROM ods_payment GROUP BY ALL
        UNION ALL SELECT 'tariff', tariff, count(*) FROM ods_billing GROUP BY ALL
        UNION ALL SELECT 'title', title, count(*) FROM ods_issue GROUP BY ALL
        UNION ALL SELECT 'device_id', device_id, count(*) FROM ods_traffic GROUP BY ALL
    """,
    listed="""
        SELECT 'pay_doc_type' AS column_name, unnest(['MASTER', 'MIR', 'VISA']) AS code
        UNION ALL SELECT 'tariff', unnest(['Gigabyte', 'Maxi', 'Megabyte', 'Mini'])
        UNION ALL SELECT 'title', unnest(['Connect', 'Disconnect', 'Setup Environment'])
        UNION ALL SELECT 'device_id', 'd00' || unnest(range(1, 10))
    """,
)


def dq_values_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payments dated outside the expected range and return the quarantined rows."""
    payments = read_valid_feed(spark, data_dir, "payment")
    out_of_range_df = feed_audits.get_out_of_range_rows(
        payments, "pay_date", *expectations.PAY_DATE_BOUNDS
    )
    quarantined_df = write_and_read_parquet(
        out_of_range_df, new_scratch_path(spark, "quarantine-pay-date")
    )
    return quarantined_df.select(
        "user_id", "pay_doc_num", "pay_date", "sum", "violation"
    )


DQ_VALUES_BETWEEN_SQL = with_shared_ctes("""
    SELECT user_id, pay_doc_num, pay_date, "sum", if(year < 2013, 'before', 'after') AS violation
    FROM payment WHERE year NOT BETWEEN 2013 AND 2020
""")


def dq_mean_median_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the yearly mean and exact median of payments and charges against their bounds."""
    tables = read_ods_feeds(spark, data_dir, ["payment", "billing"])
    return feed_audits.yearly_amount_checks(tables, *expectations.YEARLY_AMOUNT_BOUNDS)


DQ_MEAN_MEDIAN_BETWEEN_SQL = with_shared_ctes(union_all(f"""
        SELECT '{feed}' AS feed, year, count("sum") AS value_count, avg("sum") AS mean_sum,
            CAST(median(CAST("sum" AS DECIMAL(24,3))) AS DOUBLE) AS median_sum,
            coalesce(mean_sum BETWEEN 300 AND 700, false) AS mean_ok,
            coalesce(median_sum BETWEEN 300 AND 700, false) AS median_ok
        FROM ods_{feed} GROUP BY year
        """ for feed in ("payment", "billing")))


def dq_unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users that appear in the event feeds but have no master data record."""
    valid_feeds = select_valid_rows(read_inputs(spark, data_dir, EVENT_FEEDS))
    return feed_audits.find_unknown_users(valid_feeds, MASTER.read(spark, data_dir))


DQ_UNKNOWN_USERS_SQL = with_shared_ctes("""
    SELECT user_id,
        count(*) FILTER (feed = 'payment') AS payment_rows,
        count(*) FILTER (feed = 'billing') AS billing_rows,
        count(*) FILTER (feed = 'issue') AS issue_rows,
        count(*) FILTER (feed = 'traffic') AS traffic_rows,
        min(day) AS first_seen, max(day) AS last_seen
    FROM (
        SELECT 'payment' AS feed, user_id, pay_date AS day FROM payment
        UNION ALL SELECT 'billing', user_id, created_at FROM billing
        UNION ALL SELECT 'issue', user_id, CAST(start_time AS DATE) FROM issue
        UNION ALL SELECT 'traffic', user_id, CAST(event AS DATE) FROM traffic)
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM mdm_user)
    GROUP BY user_id
""")


def dq_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ODS year with its target vault table and return the persisted report."""
    model = WAREHOUSE_MODEL.only(
        *(spec.table for spec in vault_audits.TELECOM_RECONCILIATION_SPECS)
    )
    vault, source_tables = build_vault_with_sources(spark, data_dir, model)
    report = vault_audits.reconcile(source_tables, vault)
    return write_and_read_parquet(report, new_scratch_path(spark, "reconciliation"))


_COUNTS = {"rows": "count(*)", "users": "count(DISTINCT user_pk)"}

DQ_RECONCILE_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{feed}' AS feed, year, '{metric}' AS metric,
            CAST(coalesce(o.value, 0) AS DECIMAL(38,2)) AS ods_value,
            CAST(coalesce(v.value, 0) AS DECIMAL(38,2)) AS vault_value,
            ods_value = vault_value AS success
        FROM (SELECT year, load_date, {agg_expr} AS value FROM staged_{feed} GROUP BY ALL) AS o
        LEFT JOIN (SELECT load_date, {agg_expr} AS value FROM {table} GROUP BY ALL) AS v
            USING (load_date)
        """
        for feed, table, totals in (
            ("payment", "dds_link_payment", {"amount": 'sum("sum")'}),
            (
                "billing",
                "dds_link_user_billing_period_service_tariff",
                {"amount": 'sum("sum")'},
            ),
            ("issue", "dds_link_user_service", {}),
            ("traffic", "dds_link_user_device", {"bytes": "sum(bytes_received)"}),
            ("mdm", "dds_sat_mdm_details", {}),
        )
        for metric, agg_expr in (_COUNTS | totals).items()
    ),
    **WAREHOUSE_TABLES,
)

# Maps each link to its source feed and the hubs it references besides the user hub.
_LINKS = {
    "payment": ("payment", ["billing_period", "pay_doc_type"]),
    "user_account": ("payment", ["account"]),
    "user_billing_period_service_tariff": (
        "billing",
        ["billing_period", "service", "tariff"],
    ),
    "user_service": ("issue", ["service"]),
    "user_device": ("traffic", ["device_id"]),
}


def dq_vault_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from links to hubs and count unreferenced hub keys."""
    vault = build_vault(spark, data_dir, *WAREHOUSE_MODEL.hubs, *WAREHOUSE_MODEL.links)
    return vault_audits.link_integrity(vault)


DQ_VAULT_INTEGRITY_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{link}' AS link_name, '{hub}' AS hub_name, count(*) AS link_rows,
            count(*) - count(l.{hub}_pk) AS null_refs,
            count(l.{hub}_pk) - count(h.{hub}_pk) AS orphan_refs,
            count(DISTINCT h.{hub}_pk) AS used_keys,
            (SELECT count({hub}_pk) FROM dds_hub_{hub}) - used_keys AS unused_keys,
            orphan_refs = 0 AS success
        FROM dds_link_{link} AS l LEFT JOIN dds_hub_{hub} AS h ON l.{hub}_pk = h.{hub}_pk
        """ for link, (_, other_hubs) in _LINKS.items() for hub in ("user", *other_hubs)
    ),
    **WAREHOUSE_TABLES,
)


def dq_satellite_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check satellites for orphan rows and count parent keys that have no satellite rows."""
    parents = HUB_USER, HUB_DEVICE, LINK_USER_SERVICE
    vault = build_vault(spark, data_dir, *parents, *WAREHOUSE_MODEL.satellites)
    return vault_audits.satellite_integrity(vault)


DQ_SATELLITE_INTEGRITY_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT 'dds_sat_{name}_details' AS satellite_name, '{parent}' AS parent_name,
            count(*) AS satellite_rows, count(*) - count(s.{key}) AS null_refs,
            count(s.{key}) - count(p.{key}) AS orphan_refs,
            count(DISTINCT p.{key}) AS described_keys,
            (SELECT count(DISTINCT {key}) FROM {parent}) - described_keys AS undescribed_keys,
            orphan_refs = 0 AS success
        FROM dds_sat_{name}_details AS s
        LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) AS p ON s.{key} = p.{key}
        """
        for name, parent, key in (
            ("user", "dds_hub_user", "user_pk"),
            ("pay", "dds_hub_user", "user_pk"),
            ("service", "dds_link_user_service", "user_service_pk"),
            ("device", "dds_hub_device_id", "device_id_pk"),
            ("mdm", "dds_hub_user", "user_pk"),
        )
    ),
    **WAREHOUSE_TABLES,
)


def dq_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link hash keys that map to more than one combination of business keys."""
    tables = read_ods_feeds(spark, data_dir, EVENT_FEEDS)
    return vault_audits.link_key_collisions(tables, WAREHOUSE_MODEL)


DQ_HASH_COLLISIONS_SQL = with_shared_ctes(union_all(f"""
        SELECT '{link}' AS link_name, {hash_key_sql("user_id", *other_keys)} AS link_pk,
            count(DISTINCT [{", ".join(map(norm, ("user_id", *other_keys)))}]) AS combinations,
            count(*) AS row_count
        FROM ods_{feed} WHERE link_pk IS NOT NULL GROUP BY link_pk HAVING combinations > 1
        """ for link, (feed, other_keys) in _LINKS.items()))


def dq_link_lost_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments dropped by the payment link because their key was loaded in a prior year."""
    staged_df = stage(read_ods_feed(spark, data_dir, "payment"), PAYMENT_STAGE)
    return vault_audits.find_rows_dropped_by_link(
        LINK_PAYMENT, PAYMENT_STAGE, staged_df
    ).select(
        "pay_pk",
        "user_id",
        "billing_period",
        "pay_doc_num",
        "pay_date",
        "sum",
        "stored_year",
    )


DQ_LINK_LOST_PAYMENTS_SQL = with_shared_ctes("""
    SELECT pay_pk, user_id, billing_period, pay_doc_num, pay_date, "sum",
        min(year) OVER (PARTITION BY pay_pk) AS stored_year
    FROM staged_payment WHERE pay_pk IS NOT NULL QUALIFY year > stored_year
""")
