"""Queries that return each hub, link and satellite after all yearly loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultloom.functions.years import timestamp_literal, year_range
from vaultloom.jobs.master_data import UserMaster
from vaultloom.jobs.ods import build_ods_inputs
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.operators.frames import union_with_label
from vaultloom.plans import telecom
from vaultloom.plans.layouts import PAYMENT_VAULT_YEARS, WAREHOUSE_YEARS
from vaultloom.plans.model import AUDIT_COLUMNS, VaultTable
from vaultloom.queries.ods import MDM_UPSERT_SQL
from vaultloom.queries.sql_parts import (
    hash_key_sql,
    hub_sql,
    link_rows,
    with_shared_ctes,
    satellite_rows,
)
from vaultloom.queries.workspace import RUN_TIME, RUN_YEAR, build_vault
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import (
    MASTER,
    MASTER_EDITS,
    filter_landed_before,
    read_inputs,
)

_ALL_STAGES = (
    "staged_payment",
    "staged_billing",
    "staged_issue",
    "staged_traffic",
    "staged_mdm",
)
_SAT_USER = "user_pk", "user_hashdiff", "user_pk, user_hashdiff, phone, effective_from"
_MASTER_ATTRIBUTES = "legal_type", "district", "registered_at", "billing_mode", "is_vip"

# SQL definition of each table in the warehouse vault.
WAREHOUSE_TABLES = {
    "dds_hub_user": hub_sql("user", *_ALL_STAGES),
    "dds_hub_account": hub_sql("account", "staged_payment"),
    "dds_hub_pay_doc_type": hub_sql("pay_doc_type", "staged_payment"),
    "dds_hub_billing_period": hub_sql(
        "billing_period", "staged_payment", "staged_billing"
    ),
    "dds_hub_service": hub_sql("service", "staged_billing", "staged_issue"),
    "dds_hub_tariff": hub_sql("tariff", "staged_billing"),
    "dds_hub_device_id": hub_sql("device_id", "staged_traffic"),
    "dds_link_payment": link_rows(
        "staged_payment",
        "pay_pk",
        """user_pk, billing_period_pk, pay_doc_type_pk, effective_from, load_date, "sum",
        record_source""",
    ),
    "dds_link_user_account": link_rows(
        "staged_payment",
        "user_account_pk",
        "user_pk, account_pk, load_date, record_source",
    ),
    "dds_link_user_billing_period_service_tariff": link_rows(
        "staged_billing",
        "user_billing_period_service_tariff_pk",
        """user_pk, billing_period_pk, service_pk, tariff_pk, effective_from, load_date, "sum",
        record_source""",
    ),
    "dds_link_user_service": link_rows(
        "staged_issue",
        "user_service_pk",
        "user_pk, service_pk, start_time, end_time, load_date, record_source",
    ),
    "dds_link_user_device": link_rows(
        "staged_traffic",
        "user_device_pk",
        """user_pk, device_id_pk, effective_from, bytes_sent, bytes_received, load_date,
        record_source""",
    ),
    "dds_sat_user_details": satellite_rows("staged_payment", *_SAT_USER),
    "dds_sat_pay_details": satellite_rows(
        "staged_payment",
        "user_pk",
        "pay_hashdiff",
        "user_pk, pay_doc_type_pk, pay_hashdiff, pay_doc_num, effective_from",
    ),
    "dds_sat_service_details": satellite_rows(
        "staged_issue",
        "user_service_pk",
        "service_hashdiff",
        """user_service_pk, user_pk, service_pk, service_hashdiff, description, title, start_time,
        end_time""",
    ),
    "dds_sat_device_details": satellite_rows(
        "staged_traffic",
        "device_id_pk",
        "device_hashdiff",
        "device_id_pk, device_hashdiff, device_ip_addr, effective_from",
    ),
    "dds_sat_mdm_details": satellite_rows(
        "staged_mdm",
        "user_pk",
        "mdm_hashdiff",
        f"user_pk, mdm_hashdiff, {', '.join(_MASTER_ATTRIBUTES)}",
    ),
}

_PAYMENTS = "(FROM staged_payment WHERE year >= 2012)"

# SQL definition of each table in the payment-only vault.
PAYMENT_TABLES = {
    **{
        f"dds_hub_{entity}": hub_sql(entity, _PAYMENTS)
        for entity in ("user", "account", "pay_doc_type", "billing_period")
    },
    "dds_link_payment": link_rows(
        _PAYMENTS,
        "pay_pk",
        "user_pk, billing_period_pk, pay_doc_type_pk, effective_from, load_date, record_source",
    ),
    "dds_link_user_account": link_rows(
        _PAYMENTS, "user_account_pk", "user_pk, account_pk, load_date, record_source"
    ),
    "dds_sat_user_details": satellite_rows(_PAYMENTS, *_SAT_USER),
    "dds_sat_pay_details": satellite_rows(
        _PAYMENTS,
        "user_pk",
        "pay_hashdiff",
        'user_pk, pay_doc_type_pk, pay_hashdiff, pay_doc_num, "sum", effective_from',
    ),
}


def _load_table(spark: SparkSession, data_dir: str, table: VaultTable) -> DataFrame:
    return build_vault(spark, data_dir, table).read(table.table)


def _load_payment_vault_table(
    spark: SparkSession, data_dir: str, table: VaultTable
) -> DataFrame:
    model = telecom.PAYMENT_MODEL
    years = PAYMENT_VAULT_YEARS
    return build_vault(spark, data_dir, table, model=model, years=years).read(
        table.table
    )


def hub_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of users from all feeds and master data, each with its first load date."""
    return _load_table(spark, data_dir, telecom.HUB_USER)


HUB_USER_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_user"])


def hub_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of accounts that received a payment."""
    return _load_table(spark, data_dir, telecom.HUB_ACCOUNT)


HUB_ACCOUNT_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_account"])


def hub_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of billing periods referenced by payments or charges."""
    return _load_table(spark, data_dir, telecom.HUB_BILLING_PERIOD)


HUB_BILLING_PERIOD_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_billing_period"])


def hub_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of services from charges and tickets, deduplicated by normalized name."""
    return _load_table(spark, data_dir, telecom.HUB_SERVICE)


HUB_SERVICE_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_service"])


def hub_pay_doc_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of payment document types, including unrecognized codes."""
    return _load_table(spark, data_dir, telecom.HUB_PAY_DOC_TYPE)


HUB_PAY_DOC_TYPE_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_pay_doc_type"])


def hub_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of billed tariffs, including unrecognized codes."""
    return _load_table(spark, data_dir, telecom.HUB_TARIFF)


HUB_TARIFF_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_tariff"])


def hub_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub of device types in the usage records, including unrecognized codes."""
    return _load_table(spark, data_dir, telecom.HUB_DEVICE)


HUB_DEVICE_ID_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_hub_device_id"])


def hub_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the document type, tariff and device hubs."""
    hubs = telecom.HUB_PAY_DOC_TYPE, telecom.HUB_TARIFF, telecom.HUB_DEVICE
    vault = build_vault(spark, data_dir, *hubs)
    columns = "code_pk", "code_key", *AUDIT_COLUMNS
    return union_with_label(
        "hub", {hub.entity: vault.read(hub.table).toDF(*columns) for hub in hubs}
    )


HUB_CODES_SQL = with_shared_ctes(
    """
    FROM (
        SELECT 'pay_doc_type', * FROM dds_hub_pay_doc_type
        UNION ALL SELECT 'tariff', * FROM dds_hub_tariff
        UNION ALL SELECT 'device_id', * FROM dds_hub_device_id
    ) AS codes (hub, code_pk, code_key, load_date, record_source)
    """,
    **WAREHOUSE_TABLES,
)


def link_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment link of users, periods and document types, with dates and amounts."""
    return _load_table(spark, data_dir, telecom.LINK_PAYMENT)


LINK_PAYMENT_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_link_payment"])


def link_payment_without_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment-only vault's payment link, deduplicated by key and payment date."""
    return _load_payment_vault_table(spark, data_dir, telecom.LINK_PAYMENT)


LINK_PAYMENT_WITHOUT_AMOUNT_SQL = with_shared_ctes(PAYMENT_TABLES["dds_link_payment"])


def link_user_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link between users and the accounts they pay into."""
    return _load_table(spark, data_dir, telecom.LINK_USER_ACCOUNT)


LINK_USER_ACCOUNT_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_link_user_account"])


def link_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing link of users, periods, services and tariffs, with dates and amounts."""
    return _load_table(spark, data_dir, telecom.LINK_BILLING)


LINK_BILLING_SQL = with_shared_ctes(
    WAREHOUSE_TABLES["dds_link_user_billing_period_service_tariff"]
)


def link_user_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-service link built from tickets, with their start and end times."""
    return _load_table(spark, data_dir, telecom.LINK_USER_SERVICE)


LINK_USER_SERVICE_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_link_user_service"])


def link_user_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-device link, with usage timestamps and traffic volumes."""
    return _load_table(spark, data_dir, telecom.LINK_USER_DEVICE)


LINK_USER_DEVICE_SQL = with_shared_ctes(WAREHOUSE_TABLES["dds_link_user_device"])


def sat_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone number history for each user."""
    return _load_table(spark, data_dir, telecom.SAT_USER)


SAT_USER_SQL = with_shared_ctes("FROM dds_sat_user_details", **WAREHOUSE_TABLES)


def sat_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment document history for each user."""
    return _load_table(spark, data_dir, telecom.SAT_PAY)


SAT_PAY_SQL = with_shared_ctes("FROM dds_sat_pay_details", **WAREHOUSE_TABLES)


def sat_pay_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment-only vault's payment document history, which includes amounts."""
    return _load_payment_vault_table(spark, data_dir, telecom.SAT_PAY)


SAT_PAY_WITH_AMOUNT_SQL = with_shared_ctes("FROM dds_sat_pay_details", **PAYMENT_TABLES)


def sat_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of ticket titles and descriptions for each user and service."""
    return _load_table(spark, data_dir, telecom.SAT_SERVICE)


SAT_SERVICE_SQL = with_shared_ctes("FROM dds_sat_service_details", **WAREHOUSE_TABLES)


def sat_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP address history per device type; rows are skewed onto a few parent keys."""
    return _load_table(spark, data_dir, telecom.SAT_DEVICE)


SAT_DEVICE_SQL = with_shared_ctes("FROM dds_sat_device_details", **WAREHOUSE_TABLES)


def sat_mdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's master data attributes, loaded by registration year."""
    return _load_table(spark, data_dir, telecom.SAT_MASTER)


SAT_MDM_SQL = with_shared_ctes("FROM dds_sat_mdm_details", **WAREHOUSE_TABLES)


def sat_user_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone satellite rows added by a July 2021 rerun of 2020 with late-arriving data."""
    table = telecom.SAT_USER.table
    rerun_time = datetime(2021, 7, 1)
    vault = Vault(
        spark, new_scratch_path(spark, "vault"), telecom.WAREHOUSE_MODEL.only(table)
    )
    inputs = read_inputs(spark, data_dir, ["payment"])
    on_time_inputs = build_ods_inputs(filter_landed_before(inputs, RUN_TIME))
    vault.load(on_time_inputs, year_range(WAREHOUSE_YEARS[0], RUN_YEAR))
    vault.load_year(build_ods_inputs(inputs, [RUN_YEAR]), RUN_YEAR, rerun_time)
    return vault.read(table).where(col("load_date") == timestamp_literal(rerun_time))


SAT_USER_RERUN_SQL = with_shared_ctes(
    "FROM satellite WHERE load_date = '2021-07-01'",
    both_runs="""
        FROM staged_payment WHERE year <= 2020 AND landed_at < '2021-01-01'
        UNION ALL
        SELECT * REPLACE (TIMESTAMP '2021-07-01' AS load_date) FROM staged_payment WHERE year = 2020
    """,
    satellite=satellite_rows("both_runs", *_SAT_USER),
)


def sat_mdm_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MDM satellite after a July 2022 reload of all years from edited master data."""
    table = telecom.SAT_MASTER.table
    root = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(spark, root, telecom.WAREHOUSE_MODEL.only(table))
    master_df = MASTER.read(spark, data_dir)
    warehouse.load({"mdm": master_df})
    master = UserMaster(spark, root)
    master.add_records(master_df)
    master.apply_edits(MASTER_EDITS.read(spark, data_dir))
    warehouse.load({"mdm": master.read()}, load_time=datetime(2022, 7, 1))
    return warehouse.vault.read(table)


SAT_MDM_AFTER_EDITS_SQL = with_shared_ctes(
    """
    FROM dds_sat_mdm_details
    UNION ALL
    FROM edited ANTI JOIN dds_sat_mdm_details USING (user_pk, mdm_hashdiff)
    """,
    **WAREHOUSE_TABLES,
    edited=f"""
        SELECT {hash_key_sql("id")} AS user_pk, {hash_key_sql("id", *_MASTER_ATTRIBUTES)} AS mdm_hashdiff,
            {", ".join(_MASTER_ATTRIBUTES)}, TIMESTAMP '2022-07-01', 'mdm'
        FROM ({MDM_UPSERT_SQL}) WHERE year(registered_at) >= 2010
    """,
)
