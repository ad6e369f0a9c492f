"""Queries that run the vault jobs end to end and summarize their output tables."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultloom.functions.measures import MONEY_TOTAL_TYPE
from vaultloom.functions.years import ALL_YEARS, year_range
from vaultloom.jobs.vault import LoadStoppedError, StopCheck, Vault
from vaultloom.jobs.warehouse import (
    Warehouse,
    open_payment_vault,
    materialize_typed_inputs,
)
from vaultloom.operators.frames import combine_summaries
from vaultloom.plans.layouts import PAYMENT_VAULT_YEARS, WAREHOUSE_YEARS
from vaultloom.plans.orders import ORDER_MODEL, ORDERS
from vaultloom.plans.telecom import PAYMENT_MODEL, SAT_PAY
from vaultloom.quality.inventory import (
    snapshot_row_counts,
    table_totals,
    vault_tables,
    warehouse_tables,
    yearly_additions,
)
from vaultloom.queries.orders import ORDER_TABLES, STAGE_ORDERS_SQL
from vaultloom.queries.sql_parts import with_shared_ctes, union_all
from vaultloom.queries.vault_tables import PAYMENT_TABLES, WAREHOUSE_TABLES
from vaultloom.queries.workspace import RUN_TIME, RUN_YEAR
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, read_inputs


def _stored_rows_sql(tables: Iterable[str]) -> str:
    """Build SQL listing each stored row's table name, batch year, and hash key or hashdiff."""

    def hash_column_sql(table: str) -> str:
        return "COLUMNS('_hashdiff$')" if "sat_" in table else "#1"

    union_sql = union_all(
        f"SELECT '{table}', CAST(year(load_date) - 1 AS INT), {hash_column_sql(table)} FROM {table}"
        for table in tables
    )
    return f"FROM ({union_sql}) AS stored (table_name, year, key)"


_WAREHOUSE_ROWS = union_all(
    [
        _stored_rows_sql(WAREHOUSE_TABLES),
        *(
            f"SELECT 'ods_{f}', year, CAST(user_id AS VARCHAR) FROM ods_{f}"
            for f in EVENT_FEEDS
        ),
        "SELECT 'ods_mdm', year, CAST(id AS VARCHAR) FROM ods_mdm",
    ]
)
_WAREHOUSE_NAMES = [
    *WAREHOUSE_TABLES,
    *(f"ods_{feed}" for feed in (*EVENT_FEEDS, "mdm")),
]
_ADDITIONS = """
    SELECT table_name, year, count(*) AS rows_added, count(DISTINCT key) AS key_count
    FROM stored_rows GROUP BY ALL
"""


def job_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 22 warehouse tables before and after loading 2020 on top of 2010-2019."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    inputs = read_inputs(spark, data_dir)
    warehouse.load(inputs, range(WAREHOUSE_YEARS[0], RUN_YEAR))
    before_df = snapshot_row_counts(warehouse_tables(warehouse), "rows_before")
    warehouse.load_year(inputs, RUN_YEAR, RUN_TIME)
    after_df = table_totals(warehouse_tables(warehouse)).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before_df.join(after_df, "table_name")


JOB_VAULT_SQL = with_shared_ctes(
    f"""
    SELECT table_name, count(*) FILTER (year < 2020) AS rows_before,
        count(*) FILTER (year <= 2020) AS rows_after,
        count(DISTINCT key) FILTER (year <= 2020) AS key_count
    FROM unnest({_WAREHOUSE_NAMES}) AS names (table_name) LEFT JOIN stored_rows USING (table_name)
    GROUP BY ALL
    """,
    **WAREHOUSE_TABLES,
    stored_rows=_WAREHOUSE_ROWS,
)


def job_vault_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history in one call and count rows added per warehouse table and year."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(read_inputs(spark, data_dir), WAREHOUSE_YEARS)
    return yearly_additions(warehouse_tables(warehouse))


JOB_VAULT_BACKFILL_SQL = with_shared_ctes(
    _ADDITIONS, **WAREHOUSE_TABLES, stored_rows=_WAREHOUSE_ROWS
)


def job_vault_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse already loaded through 2016; the result matches a full backfill."""
    root = new_scratch_path(spark, "warehouse")
    inputs = read_inputs(spark, data_dir)
    Warehouse(spark, root).load(inputs, year_range(WAREHOUSE_YEARS[0], 2016))
    warehouse = Warehouse(spark, root)
    warehouse.load(inputs, WAREHOUSE_YEARS)
    return yearly_additions(warehouse_tables(warehouse))


JOB_VAULT_CATCH_UP_SQL = JOB_VAULT_BACKFILL_SQL


def job_vault_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows added per year to the eight tables of the payment-only vault."""
    vault = open_payment_vault(spark, new_scratch_path(spark, "warehouse"))
    inputs = read_inputs(spark, data_dir, ["payment"])
    vault.load(
        materialize_typed_inputs(vault.model, inputs, PAYMENT_VAULT_YEARS),
        PAYMENT_VAULT_YEARS,
    )
    additions_df = yearly_additions(vault_tables(vault), totals=["sum"])
    return additions_df.withColumn("amount", col("sum").cast(MONEY_TOTAL_TYPE)).drop(
        "sum"
    )


JOB_VAULT_PAYMENT_SQL = with_shared_ctes(
    f"""
    FROM ({_ADDITIONS}) LEFT JOIN (
        SELECT 'dds_sat_pay_details' AS table_name, CAST(year(load_date) - 1 AS INT) AS year,
            sum("sum") AS amount
        FROM dds_sat_pay_details GROUP BY ALL
    ) USING (table_name, year)
    """,
    **PAYMENT_TABLES,
    stored_rows=_stored_rows_sql(PAYMENT_TABLES),
)


def job_vault_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track payment vault row counts across an interrupted 2020 load and two reruns.

    The load stops before its last table. Each run uses a new `Vault`, so state is recovered only
    from storage.
    """
    root = new_scratch_path(spark, "warehouse")
    inputs = read_inputs(spark, data_dir, ["payment"])
    sources = materialize_typed_inputs(
        PAYMENT_MODEL, inputs, year_range(PAYMENT_VAULT_YEARS[0], RUN_YEAR)
    )

    def count_rows(column: str) -> DataFrame:
        return snapshot_row_counts(
            vault_tables(open_payment_vault(spark, root)), column
        )

    def run_load(should_stop: StopCheck | None = None) -> None:
        open_payment_vault(spark, root, should_stop).load_year(
            sources, RUN_YEAR, RUN_TIME
        )

    open_payment_vault(spark, root).load(
        sources, range(PAYMENT_VAULT_YEARS[0], RUN_YEAR)
    )
    snapshots = [count_rows("rows_before")]
    with suppress(LoadStoppedError):
        run_load(should_stop=lambda table: table == SAT_PAY.table)
    snapshots.append(count_rows("rows_at_stop"))
    for column in ("rows_after_restart", "rows_after_repeat"):
        run_load()
        snapshots.append(count_rows(column))
    return combine_summaries(snapshots, ["table_name"])


JOB_VAULT_RESTART_SQL = with_shared_ctes(
    f"""
    SELECT table_name, count(*) FILTER (year < 2020) AS rows_before,
        count(*) FILTER (year < 2020 OR (year = 2020 AND table_name <> 'dds_sat_pay_details'))
            AS rows_at_stop,
        count(*) FILTER (year <= 2020) AS rows_after_restart,
        count(*) FILTER (year <= 2020) AS rows_after_repeat
    FROM unnest({list(PAYMENT_TABLES)}) AS names (table_name)
    LEFT JOIN stored_rows USING (table_name)
    GROUP BY table_name
    """,
    **PAYMENT_TABLES,
    stored_rows=_stored_rows_sql(PAYMENT_TABLES),
)


def job_vault_own_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added per year to a vault with a custom model for retail orders."""
    vault = Vault(spark, new_scratch_path(spark, "orders"), ORDER_MODEL)
    vault.load({"orders": ORDERS.read(spark, data_dir)}, ALL_YEARS)
    return yearly_additions(vault_tables(vault))


JOB_VAULT_OWN_MODEL_SQL = with_shared_ctes(
    _ADDITIONS,
    staged_orders=STAGE_ORDERS_SQL,
    **ORDER_TABLES,
    stored_rows=_stored_rows_sql(ORDER_TABLES),
)
