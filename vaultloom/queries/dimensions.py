"""Vault PIT, bridge and dimension views, SCD Type 2 histories, and user entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from vaultloom.functions.years import year_range
from vaultloom.marts import customers, histories, vault_views
from vaultloom.plans import telecom
from vaultloom.queries.sql_parts import norm, with_shared_ctes
from vaultloom.queries.vault_tables import WAREHOUSE_TABLES
from vaultloom.queries.workspace import build_vault, read_valid_feed
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import MASTER, MASTER_EDITS
from vaultloom.storage.year_table import YearPartitionedTable

SNAPSHOT_YEARS = year_range(2011, 2021)


def pit_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user PIT table: each satellite's latest load date as of each yearly snapshot."""
    satellites = telecom.SAT_USER, telecom.SAT_PAY, telecom.SAT_MASTER
    vault = build_vault(spark, data_dir, telecom.HUB_USER, *satellites)
    snapshots = vault_views.user_point_in_time(vault, SNAPSHOT_YEARS)
    pit_df = snapshots.withColumn("year", year("snapshot_at"))
    table = YearPartitionedTable(
        spark, new_scratch_path(spark, "pit-user"), pit_df.schema
    )
    table.replace(pit_df, SNAPSHOT_YEARS)
    return table.read().drop("year")


PIT_USER_SQL = with_shared_ctes(
    """
    SELECT user_pk, snapshot_at,
        (SELECT max(load_date) FROM dds_sat_user_details AS s
            WHERE s.user_pk = h.user_pk AND s.load_date <= snapshot_at) AS user_load_date,
        (SELECT max(load_date) FROM dds_sat_pay_details AS s
            WHERE s.user_pk = h.user_pk AND s.load_date <= snapshot_at) AS pay_load_date,
        (SELECT max(load_date) FROM dds_sat_mdm_details AS s
            WHERE s.user_pk = h.user_pk AND s.load_date <= snapshot_at) AS mdm_load_date
    FROM dds_hub_user AS h JOIN snapshots ON h.load_date <= snapshot_at
    WHERE user_pk IS NOT NULL
    """,
    **WAREHOUSE_TABLES,
    snapshots="SELECT make_timestamp(unnest(range(2011, 2022)), 1, 1, 0, 0, 0) AS snapshot_at",
)


def bridge_account_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from accounts to the services their users were billed for."""
    vault = build_vault(
        spark, data_dir, telecom.LINK_USER_ACCOUNT, telecom.LINK_BILLING
    )
    return vault_views.account_service_bridge(vault)


BRIDGE_ACCOUNT_SERVICE_SQL = with_shared_ctes(
    """
    SELECT account_pk, user_pk, service_pk, min(effective_from) AS first_billed,
        max(effective_from) AS last_billed, count(DISTINCT billing_period_pk) AS period_count,
        count(DISTINCT tariff_pk) AS tariff_count
    FROM dds_link_user_account JOIN dds_link_user_billing_period_service_tariff USING (user_pk)
    WHERE account_pk IS NOT NULL AND service_pk IS NOT NULL
    GROUP BY ALL
    """,
    **WAREHOUSE_TABLES,
)


def dim_user_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current, denormalized row per user from the hub, satellites and links."""
    links = telecom.LINK_USER_ACCOUNT, telecom.LINK_USER_DEVICE
    satellites = telecom.SAT_USER, telecom.SAT_MASTER
    vault = build_vault(spark, data_dir, telecom.HUB_USER, *links, *satellites)
    return vault_views.current_users(vault)


DIM_USER_CURRENT_SQL = with_shared_ctes(
    """
    SELECT h.user_pk, user_key, legal_type, district, billing_mode, is_vip,
        (SELECT phone FROM dds_sat_user_details AS s WHERE s.user_pk = h.user_pk
            ORDER BY s.load_date DESC, effective_from DESC, phone DESC NULLS LAST LIMIT 1) AS phone,
        (SELECT count(DISTINCT account_pk) FROM dds_link_user_account AS l
            WHERE l.user_pk = h.user_pk) AS account_count,
        (SELECT count(DISTINCT device_id_pk) FROM dds_link_user_device AS l
            WHERE l.user_pk = h.user_pk) AS device_count
    FROM dds_hub_user AS h LEFT JOIN dds_sat_mdm_details AS m ON m.user_pk = h.user_pk
    WHERE h.user_pk IS NOT NULL
    """,
    **WAREHOUSE_TABLES,
)


def sat_user_end_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone satellite with load end dates and a flag on each user's latest rows."""
    satellite = build_vault(spark, data_dir, telecom.SAT_USER).read(
        telecom.SAT_USER.table
    )
    return vault_views.with_load_end_date(
        satellite.drop("record_source"), telecom.SAT_USER.parent
    )


SAT_USER_END_DATED_SQL = with_shared_ctes(
    """
    SELECT *, if(load_end_date IS NULL, 'Y', 'N') AS latest
    FROM (
        SELECT * EXCLUDE (record_source),
            (SELECT min(load_date) FROM dds_sat_user_details AS later
                WHERE later.user_pk = s.user_pk AND later.load_date > s.load_date) AS load_end_date
        FROM dds_sat_user_details AS s WHERE user_pk IS NOT NULL)
    """,
    **WAREHOUSE_TABLES,
)


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user history from master records and edits, ignoring no-op edits."""
    return histories.user_history(
        MASTER.read(spark, data_dir), MASTER_EDITS.read(spark, data_dir)
    )


DIM_USER_HISTORY_SQL = """
    WITH states AS (
        SELECT *, false AS is_deleted FROM mdm_user
        UNION ALL BY NAME
        FROM mdm_user_edit
        QUALIFY row_number() OVER (PARTITION BY id, edited_at ORDER BY edit_id DESC) = 1),
    changes AS (
        SELECT *, if(is_deleted, NULL, [legal_type, district, billing_mode, is_vip::TEXT]) AS open
        FROM states
        QUALIFY open IS DISTINCT FROM
            lag(open) OVER (PARTITION BY id ORDER BY edited_at NULLS FIRST)),
    spans AS (
        SELECT *, lead(edited_at) OVER (PARTITION BY id ORDER BY edited_at NULLS FIRST) AS valid_to
        FROM changes)
    SELECT id,
        (row_number() OVER (PARTITION BY id ORDER BY edited_at NULLS FIRST))::INT AS version_no,
        legal_type, district, billing_mode, is_vip, edited_at AS valid_from, valid_to
    FROM spans WHERE NOT is_deleted
"""


def device_ip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP address history of each user and device across all years."""
    return histories.address_history(read_valid_feed(spark, data_dir, "traffic"))


# Traffic records with a non-null user ID, device ID and IP address.
DEVICE_ADDRESSES = f"""
    FROM (
        SELECT user_id, {norm("device_id")} AS device_id,
            {norm("device_ip_addr")} AS device_ip_addr, event
        FROM traffic)
    WHERE COLUMNS(*) IS NOT NULL
"""

DEVICE_IP_HISTORY_SQL = with_shared_ctes(
    """
    SELECT user_id, device_id, row_number() OVER runs AS run_no, device_ip_addr,
        min(event) AS valid_from, lead(min(event)) OVER runs AS valid_to, count(*) AS record_count
    FROM (
        SELECT *,
            n - row_number() OVER (PARTITION BY user_id, device_id, device_ip_addr ORDER BY n)
                AS run
        FROM numbered)
    GROUP BY user_id, device_id, device_ip_addr, run
    WINDOW runs AS (PARTITION BY user_id, device_id ORDER BY min(n))
    """,
    numbered=f"""
        SELECT *,
            row_number() OVER (PARTITION BY user_id, device_id ORDER BY event, device_ip_addr) AS n
        FROM ({DEVICE_ADDRESSES})
    """,
)


def service_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each service was active for each user."""
    return histories.service_spans(read_valid_feed(spark, data_dir, "issue"))


SERVICE_EFFECTIVITY_SQL = with_shared_ctes(
    """
    SELECT user_id, service, min(start_time) AS connected_at, disconnected_at
    FROM (
        SELECT *, (
            SELECT min(start_time) FROM tickets AS d
            WHERE d.title = 'Disconnect' AND d.user_id = c.user_id AND d.service = c.service
                AND d.start_time >= c.start_time) AS disconnected_at
        FROM tickets AS c WHERE title = 'Connect' AND user_id IS NOT NULL AND service IS NOT NULL)
    GROUP BY ALL
    """,
    tickets=f"SELECT user_id, {norm('service')} AS service, start_time, title FROM issue",
)


def user_same_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by shared accounts and phone numbers to find potential duplicate customers."""
    return customers.same_as_groups(read_valid_feed(spark, data_dir, "payment"))
