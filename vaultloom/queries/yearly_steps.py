"""Queries for the individual steps of the 2020 load, to debug why a row was or was not loaded.

Unlike the job queries, which report counts, these return the rows at each step: filtering to the
year, detecting changes against the stored history, and writing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count

from vaultloom.jobs.lake import Lake, build_lake_rows
from vaultloom.jobs.ods import Ods, build_ods_rows
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import materialize_typed_inputs
from vaultloom.operators.deltas import current_rows, filter_by_staged_keys
from vaultloom.operators.keys import first_per_key
from vaultloom.operators.staging import published, stage, view_name
from vaultloom.plans import telecom
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.plans.model import VaultTable
from vaultloom.queries.sql_parts import with_shared_ctes
from vaultloom.queries.vault_tables import WAREHOUSE_TABLES
from vaultloom.queries.workspace import RUN_TIME, RUN_YEAR, read_ods_feed
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import (
    PAYMENT,
    TRAFFIC,
    Inputs,
    filter_landed_before,
    read_inputs,
)

_STORED_BY_THEN = "year = 2020 OR landed_at < '2021-01-01'"


def _prepare_yearly_run(
    spark: SparkSession, data_dir: str, table: VaultTable
) -> tuple[Vault, Inputs]:
    """Return a single-table vault loaded with prior years, and the typed inputs for `RUN_YEAR`."""
    model = telecom.WAREHOUSE_MODEL.only(table.table)
    vault = Vault(spark, new_scratch_path(spark, "vault"), model)
    inputs = read_inputs(spark, data_dir, model.stage_names)
    sources = materialize_typed_inputs(
        model, inputs, range(WAREHOUSE_YEARS[0], RUN_YEAR + 1)
    )
    vault.load(sources, range(WAREHOUSE_YEARS[0], RUN_YEAR))
    return vault, {
        name: df.where(col("year") == RUN_YEAR) for name, df in sources.items()
    }


def payments_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments selected by the warehouse load, filtered on a parsed date string."""
    return build_ods_rows("payment", PAYMENT.read(spark, data_dir), [RUN_YEAR])


PAYMENTS_OF_YEAR_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (landed_at) FROM ods_payment WHERE year = 2020"
)


def usage_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage records selected by the lake load, filtered on an epoch timestamp."""
    return build_lake_rows("traffic", TRAFFIC.read(spark, data_dir), [RUN_YEAR])


USAGE_OF_YEAR_SQL = with_shared_ctes(
    "SELECT * EXCLUDE (landed_at) FROM lake_traffic WHERE year = 2020"
)


def lake_year_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake payments as of the end of 2020, overwrite only that year, and return the table."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    inputs = read_inputs(spark, data_dir, ["payment"])
    lake.load(filter_landed_before(inputs, RUN_TIME))
    lake.load_year(inputs, RUN_YEAR)
    return lake.read("ods_payment")


LAKE_YEAR_REPLACED_SQL = with_shared_ctes(
    f"SELECT * EXCLUDE (landed_at) FROM lake_payment WHERE {_STORED_BY_THEN}"
)


def ods_year_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ODS charges as of the end of 2020, fully reload only that year, and return the table."""
    ods = Ods(spark, new_scratch_path(spark, "ods"))
    inputs = read_inputs(spark, data_dir, ["billing"])
    ods.reload(filter_landed_before(inputs, RUN_TIME))
    ods.reload(inputs, [RUN_YEAR])
    return ods.read("billing")


ODS_YEAR_RELOADED_SQL = with_shared_ctes(
    f"SELECT * EXCLUDE (landed_at) FROM ods_billing WHERE {_STORED_BY_THEN}"
)


def payers_in_stage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the year's payments per user by running SQL against the staging view."""
    staged_df = stage(
        payments_of_year(spark, data_dir), telecom.PAYMENT_STAGE, RUN_TIME
    )
    with published({"payment": staged_df}, [RUN_YEAR]):
        return spark.sql(f"""
            SELECT user_pk, load_date, count(*) AS payments, CAST(sum(sum) AS decimal(38,2)) AS paid
            FROM {view_name("payment", [RUN_YEAR])} GROUP BY user_pk, load_date""")


PAYERS_IN_STAGE_VIEW_SQL = with_shared_ctes("""
    SELECT user_pk, load_date, count(*) AS payments, sum("sum") AS paid
    FROM staged_payment WHERE year = 2020 GROUP BY ALL
""")


def _build_hash_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a lookup from each hash to its source values, since hashes cannot be reversed."""
    spec = telecom.PAYMENT_STAGE
    staged_df = stage(read_ods_feed(spark, data_dir, spec.name), spec)
    return staged_df.groupBy(name, *spec.hash_inputs[name]).agg(
        count("*").alias("row_count")
    )


def _hash_lookup_sql(columns: str) -> str:
    return with_shared_ctes(
        f"SELECT {columns}, count(*) AS row_count FROM staged_payment GROUP BY ALL"
    )


def account_key_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account hub key to all the raw account values that hash to it."""
    return _build_hash_lookup(spark, data_dir, "account_pk")


ACCOUNT_KEY_DICTIONARY_SQL = _hash_lookup_sql("account_pk, account")


def payment_key_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each payment link key to the users, periods and document types that hash to it."""
    return _build_hash_lookup(spark, data_dir, "pay_pk")


PAYMENT_KEY_DICTIONARY_SQL = _hash_lookup_sql(
    "pay_pk, user_id, billing_period, pay_doc_type"
)


def phone_hashdiff_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each phone satellite hashdiff to the users and phone numbers that hash to it."""
    return _build_hash_lookup(spark, data_dir, "user_hashdiff")


PHONE_HASHDIFF_DICTIONARY_SQL = _hash_lookup_sql("user_hashdiff, user_id, phone")


def first_account_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest payment, which identifies the load that added the account."""
    staged_df = stage(read_ods_feed(spark, data_dir, "payment"), telecom.PAYMENT_STAGE)
    sort_columns = ["pay_date", "pay_doc_num", "user_id", "account"]
    payments_df = staged_df.select("account_pk", *sort_columns, "load_date")
    return first_per_key(
        payments_df, ["account_pk"], [*map(asc_nulls_last, sort_columns)]
    )


FIRST_ACCOUNT_PAYMENTS_SQL = with_shared_ctes("""
    SELECT account_pk, pay_date, pay_doc_num, user_id, account, load_date FROM staged_payment
    QUALIFY row_number() OVER (
        PARTITION BY account_pk ORDER BY pay_date, pay_doc_num, user_id, account) = 1
""")


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the rows it would insert into the user hub."""
    vault, sources = _prepare_yearly_run(spark, data_dir, telecom.HUB_USER)
    return vault.preview(sources, RUN_YEAR)[telecom.HUB_USER.table]


NEW_USERS_SQL = with_shared_ctes(
    "FROM dds_hub_user WHERE load_date = '2021-01-01'", **WAREHOUSE_TABLES
)


def phone_history_of_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored phone history of the year's payers; other users cannot affect the load."""
    vault, sources = _prepare_yearly_run(spark, data_dir, telecom.SAT_USER)
    staged_inputs = {"payment": stage(sources["payment"], telecom.PAYMENT_STAGE)}
    return filter_by_staged_keys(
        telecom.SAT_USER, staged_inputs, vault.read(telecom.SAT_USER.table)
    )


_PHONE_HISTORY = """
    FROM dds_sat_user_details WHERE load_date < '2021-01-01'
        AND user_pk IN (SELECT user_pk FROM staged_payment WHERE year = 2020)
"""

PHONE_HISTORY_OF_PAYERS_SQL = with_shared_ctes(_PHONE_HISTORY, **WAREHOUSE_TABLES)


def current_phones_of_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored phone rows of the year's payers, used for change detection."""
    vault, sources = _prepare_yearly_run(spark, data_dir, telecom.SAT_USER)
    staged_df = stage(sources["payment"], telecom.PAYMENT_STAGE)
    return current_rows(telecom.SAT_USER, vault.read(telecom.SAT_USER.table), staged_df)


CURRENT_PHONES_OF_PAYERS_SQL = with_shared_ctes(
    f"{_PHONE_HISTORY} QUALIFY rank() OVER (PARTITION BY user_pk ORDER BY load_date DESC) = 1",
    **WAREHOUSE_TABLES,
)


def changed_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the new or changed rows it would add to the phone satellite."""
    vault, sources = _prepare_yearly_run(spark, data_dir, telecom.SAT_USER)
    return vault.preview(sources, RUN_YEAR)[telecom.SAT_USER.table]


CHANGED_PHONES_SQL = with_shared_ctes(
    "FROM dds_sat_user_details WHERE load_date = '2021-01-01'", **WAREHOUSE_TABLES
)


def link_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-account link after appending `RUN_YEAR` to the prior years."""
    vault, sources = _prepare_yearly_run(spark, data_dir, telecom.LINK_USER_ACCOUNT)
    vault.load_year(sources, RUN_YEAR)
    return vault.read(telecom.LINK_USER_ACCOUNT.table)


LINK_AFTER_APPEND_SQL = with_shared_ctes(
    "FROM dds_link_user_account WHERE load_date <= '2021-01-01'", **WAREHOUSE_TABLES
)
