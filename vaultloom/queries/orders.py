"""Staging and table queries for the retail orders vault, an example of a custom model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.years import ALL_YEARS
from vaultloom.jobs.vault import Vault
from vaultloom.operators.staging import filter_by_years, stage
from vaultloom.plans.orders import ORDER_MODEL, ORDER_STAGE, ORDERS
from vaultloom.queries.sql_parts import hash_key_sql, hub_sql, link_rows, satellite_rows
from vaultloom.session import new_scratch_path

# SQL definition of each table in the orders vault.
ORDER_TABLES = {
    "hub_customer": hub_sql("customer", "staged_orders"),
    "hub_priority": hub_sql("priority", "staged_orders"),
    "link_customer_priority": link_rows(
        "staged_orders",
        "customer_priority_pk",
        "customer_pk, priority_pk, load_date, record_source",
    ),
    "sat_customer_status": satellite_rows(
        "staged_orders",
        "customer_pk",
        "status_hashdiff",
        "customer_pk, status_hashdiff, o_orderstatus, o_orderdate",
    ),
}


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders with their business keys, hash keys, hashdiff and audit columns."""
    return stage(
        filter_by_years(ORDERS.read(spark, data_dir), ORDER_STAGE, ALL_YEARS),
        ORDER_STAGE,
    )


STAGE_ORDERS_SQL = f"""
    SELECT o_custkey, o_orderstatus, o_orderdate, o_orderpriority,
        CAST(o_custkey AS VARCHAR) AS customer_key, o_orderpriority AS priority_key,
        'orders' AS record_source,
        {hash_key_sql("o_custkey")} AS customer_pk,
        {hash_key_sql("o_orderpriority")} AS priority_pk,
        {hash_key_sql("o_custkey", "o_orderpriority")} AS customer_priority_pk,
        {hash_key_sql("o_custkey", "o_orderstatus")} AS status_hashdiff,
        make_timestamp(year(o_orderdate) + 1, 1, 1, 0, 0, 0) AS load_date
    FROM orders WHERE o_orderdate IS NOT NULL
"""


def _load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    vault = Vault(spark, new_scratch_path(spark, "orders"), ORDER_MODEL.only(table))
    vault.load({"orders": ORDERS.read(spark, data_dir)}, ALL_YEARS)
    return vault.read(table)


def _table_sql(table: str) -> str:
    return f"WITH staged_orders AS ({STAGE_ORDERS_SQL}) FROM ({ORDER_TABLES[table]})"


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer hub: one row per customer with orders, with their earliest load date."""
    return _load_table(spark, data_dir, "hub_customer")


HUB_CUSTOMER_SQL = _table_sql("hub_customer")


def link_customer_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link between customers and their order priorities."""
    return _load_table(spark, data_dir, "link_customer_priority")


LINK_CUSTOMER_PRIORITY_SQL = _table_sql("link_customer_priority")


def sat_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the satellite that tracks each customer's order status history."""
    return _load_table(spark, data_dir, "sat_customer_status")


SAT_CUSTOMER_STATUS_SQL = _table_sql("sat_customer_status")
