"""Warehouse maintenance queries: catalog tables, refills, compaction, erasure and validation."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from vaultloom.functions.names import to_sql_literal
from vaultloom.functions.years import year_range
from vaultloom.jobs.erasure import get_deleted_users, erase_users
from vaultloom.jobs.lake import Lake
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import Warehouse, materialize_typed_inputs
from vaultloom.operators.frames import literal_rows, combine_summaries, union_by_name
from vaultloom.plans.layouts import LAKE_YEARS, WAREHOUSE_YEARS
from vaultloom.plans.telecom import WAREHOUSE_MODEL
from vaultloom.quality import expectations
from vaultloom.quality.inventory import (
    snapshot_row_counts,
    vault_tables,
    warehouse_tables,
)
from vaultloom.quality.vault_suites import WAREHOUSE_SUITES, check_vault
from vaultloom.queries.sql_parts import (
    hash_key_sql,
    norm,
    with_shared_ctes,
    set_differences_sql,
    union_all,
)
from vaultloom.queries.vault_tables import WAREHOUSE_TABLES
from vaultloom.queries.workspace import RUN_TIME, RUN_YEAR, build_vault
from vaultloom.session import checkpoint, map_concurrently, new_scratch_path
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    FEEDS,
    MASTER_EDITS,
    filter_landed_before,
    read_inputs,
    read_named_inputs,
)
from vaultloom.storage.folders import write_and_read_parquet

_ODS_USERS = {f"ods_{feed}": "id" if feed == "mdm" else "user_id" for feed in FEEDS}
_USER_TABLES = [name for name, sql in WAREHOUSE_TABLES.items() if "user_pk" in sql]


def _create_schema(spark: SparkSession, purpose: str) -> str:
    schema = f"{purpose}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {to_sql_literal(new_scratch_path(spark, purpose))}"
    )
    return schema


def job_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 27 lake and warehouse catalog tables via SQL, before and after loading 2020."""
    raw_inputs = read_inputs(spark, data_dir)
    staging_schema = _create_schema(spark, "stg")
    source_tables = {feed: f"{staging_schema}.{feed}" for feed in EVENT_FEEDS}
    source_tables["mdm"] = f"{_create_schema(spark, 'mdm')}.user"
    schemas = {layer: _create_schema(spark, layer) for layer in ("lake", "warehouse")}
    lake = Lake.in_schema(spark, schemas["lake"])
    warehouse = Warehouse.in_schema(spark, schemas["warehouse"])
    tables = {"lake": lake.tables, "warehouse": [*_ODS_USERS, *warehouse.vault.tables]}

    def ingest_and_load(
        historical: bool, lake_years: range, warehouse_years: range
    ) -> None:
        def ingest_feed(feed: str) -> None:
            is_historical = (FEEDS[feed].year() < RUN_YEAR).eqNullSafe(True)
            raw_inputs[feed].where(is_historical == historical).write.saveAsTable(
                source_tables[feed], mode="append"
            )

        map_concurrently(spark, ingest_feed, source_tables)
        inputs = read_named_inputs(spark, source_tables)
        lake.load({feed: inputs[feed] for feed in EVENT_FEEDS}, lake_years)
        warehouse.load(inputs, warehouse_years)

    def summarize_tables(count_column: str) -> DataFrame:
        def summarize_table(layer: str, name: str) -> DataFrame:
            table = f"{schemas[layer]}.{name}"
            user_columns = {"id", "user_id", "user_pk"}.intersection(
                spark.table(table).columns
            )
            user_count = (
                f"count(DISTINCT {user_columns.pop()})"
                if user_columns
                else "bigint(NULL)"
            )
            return spark.sql(f"""
                SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS {count_column},
                    {user_count} AS user_count
                FROM {table}""")

        return union_by_name(
            summarize_table(layer, name) for layer in tables for name in tables[layer]
        )

    initial_year_ranges = (
        year_range(years[0], RUN_YEAR) for years in (LAKE_YEARS, WAREHOUSE_YEARS)
    )
    ingest_and_load(True, *initial_year_ranges)
    before_df = checkpoint(summarize_tables("rows_before").drop("user_count"))
    ingest_and_load(False, year_range(RUN_YEAR), year_range(RUN_YEAR))
    return combine_summaries(
        [before_df, summarize_tables("rows_after")], ["layer", "table_name"]
    )


JOB_CATALOG_TABLES_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{layer}' AS layer, '{name}' AS table_name,
            count(*) FILTER ({year_expr} < 2020) AS rows_before, count(*) AS rows_after,
            {f"count(DISTINCT {user_column})" if user_column else "NULL::BIGINT"} AS user_count
        FROM {source}"""
        for layer, name, source, year_expr, user_column in [
            *(
                ("lake", f"ods_{f}", f"lake_{f}", "year", "user_id")
                for f in EVENT_FEEDS
            ),
            ("lake", "dm_user_traffic", "user_years", "year", "user_id"),
            *(
                ("warehouse", name, name, "year", user_column)
                for name, user_column in _ODS_USERS.items()
            ),
            *(
                (
                    "warehouse",
                    name,
                    name,
                    "year(load_date) - 1",
                    name in _USER_TABLES and "user_pk",
                )
                for name in WAREHOUSE_TABLES
            ),
        ]
    ),
    **WAREHOUSE_TABLES,
    user_years="SELECT DISTINCT year, user_id FROM lake_traffic",
)


def job_year_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track warehouse row counts while deleting 2019, refilling 2019-2020 and reloading 2020."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    inputs = read_inputs(spark, data_dir)

    def count_rows(column: str) -> DataFrame:
        return snapshot_row_counts(warehouse_tables(warehouse), column)

    on_time_inputs = {
        **inputs,
        **filter_landed_before(read_inputs(spark, data_dir, EVENT_FEEDS), RUN_TIME),
    }
    warehouse.load(on_time_inputs, year_range(WAREHOUSE_YEARS[0], RUN_YEAR))
    snapshots = [count_rows("rows_before")]
    map_concurrently(
        spark, lambda feed: warehouse.ods.delete_year(feed, RUN_YEAR - 1), inputs
    )
    snapshots.append(count_rows("rows_after_delete"))
    warehouse.refill(inputs, year_range(RUN_YEAR - 1, RUN_YEAR))
    snapshots.append(count_rows("rows_after_refill"))
    warehouse.refill(
        inputs, year_range(RUN_YEAR, RUN_YEAR), load_time=datetime(2021, 7, 1)
    )
    return combine_summaries(
        [*snapshots, count_rows("rows_after_load")], ["table_name"]
    )


_ON_TIME = {
    feed: "year <= 2020" + ("" if feed == "mdm" else " AND landed_at < '2021-01-01'")
    for feed in FEEDS
}

JOB_YEAR_REFILL_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{name}' AS table_name, count(*) FILTER ({before}) AS rows_before,
            count(*) FILTER ({before} AND NOT {deleted}) AS rows_after_delete,
            count(*) FILTER ({before} OR {refilled}) AS rows_after_refill,
            count(*) FILTER ({before} OR {loaded}) AS rows_after_load
        FROM {name}"""
        for name, before, deleted, refilled, loaded in [
            *(
                (f"ods_{feed}", on_time, "year = 2019", *["year IN (2019, 2020)"] * 2)
                for feed, on_time in _ON_TIME.items()
            ),
            *(
                (t, "load_date < '2021-07-01'", "false", "false", "true")
                for t in WAREHOUSE_TABLES
            ),
        ]
    ),
    **{
        f"twice_{feed}": f"""
            FROM staged_{feed} WHERE {on_time}
            UNION ALL
            SELECT * REPLACE (TIMESTAMP '2021-07-01' AS load_date)
            FROM staged_{feed} WHERE year = 2020"""
        for feed, on_time in _ON_TIME.items()
    },
    **{
        name: sql.replace("staged_", "twice_") for name, sql in WAREHOUSE_TABLES.items()
    },
)


def job_vault_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vault row and file counts while compacting ten yearly loads and loading later years."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), WAREHOUSE_MODEL)
    sources = materialize_typed_inputs(
        vault.model, read_inputs(spark, data_dir), WAREHOUSE_YEARS, by_year=True
    )

    def snapshot_metrics(suffix: str, *extra_aggs: Column) -> list[DataFrame]:
        row_count = count("*").alias(f"rows_{suffix}")
        counts_df = union_by_name(
            vault.read(name).agg(lit(name).alias("table_name"), row_count, *extra_aggs)
            for name in vault.tables
        )
        file_counts = (
            {
                "table_name": name,
                f"files_{suffix}": sum(map(len, table.file_sizes().values())),
            }
            for name, table in vault.tables.items()
        )
        return [checkpoint(counts_df), literal_rows(spark, file_counts)]

    for year in range(WAREHOUSE_YEARS[0], RUN_YEAR):
        vault.load_year(sources, year)
    snapshots = snapshot_metrics("before")
    vault.compact()
    snapshots += snapshot_metrics(
        "compacted", count_distinct("load_date").alias("load_count")
    )
    vault.load(sources, WAREHOUSE_YEARS)
    snapshots.append(snapshot_row_counts(vault_tables(vault), "rows_after_load"))
    return combine_summaries(snapshots, ["table_name"]).select(
        "table_name",
        "rows_before",
        "rows_compacted",
        "load_count",
        "rows_after_load",
        *(col(name).cast("bigint") for name in ("files_before", "files_compacted")),
    )


# File counts depend on the cluster, so this query omits the trailing file count columns.
COMPACTED_ROW_COUNTS_SQL = with_shared_ctes(
    union_all(f"""
        SELECT '{name}' AS table_name, count(*) FILTER (load_date <= '2020-01-01') AS rows_before,
            rows_before AS rows_compacted,
            count(DISTINCT load_date) FILTER (load_date <= '2020-01-01') AS load_count,
            count(*) AS rows_after_load
        FROM {name}""" for name in WAREHOUSE_TABLES),
    **WAREHOUSE_TABLES,
)


def job_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users whose master record was deleted and count the rows removed from each table."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(read_inputs(spark, data_dir))
    before_df = snapshot_row_counts(warehouse_tables(warehouse), "rows_before")
    erase_users(warehouse, get_deleted_users(MASTER_EDITS.read(spark, data_dir)))
    after_df = snapshot_row_counts(warehouse_tables(warehouse), "rows_after")
    return combine_summaries([before_df, after_df], ["table_name"]).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_removed",
        "rows_after",
    )


_ERASED_ROWS = {
    **{
        name: f"{user_column} IN (SELECT id FROM erased)"
        for name, user_column in _ODS_USERS.items()
    },
    **dict.fromkeys(WAREHOUSE_TABLES, "false"),
    **dict.fromkeys(_USER_TABLES, "user_pk IN (SELECT hash FROM erased)"),
    "dds_sat_device_details": """device_hashdiff IN (
        SELECT device_hashdiff FROM staged_traffic WHERE user_id IN (SELECT id FROM erased))""",
    "dds_hub_account": """account_pk IN (
        SELECT account_pk FROM dds_link_user_account LEFT JOIN erased ON user_pk = hash
        GROUP BY account_pk HAVING count(hash) = count(*))""",
}

JOB_USER_ERASURE_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT '{name}' AS table_name, count(*) AS rows_before,
            count(*) FILTER (gone) AS rows_removed, rows_before - rows_removed AS rows_after
        FROM (SELECT {condition} AS gone FROM {name})"""
        for name, condition in _ERASED_ROWS.items()
    ),
    **WAREHOUSE_TABLES,
    erased=f"""
        SELECT id, {hash_key_sql("id")} AS hash FROM mdm_user_edit
        QUALIFY is_deleted
            AND row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1""",
)


def dq_vault_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality suites on all 17 vault tables, then write and return the report."""
    vault = build_vault(spark, data_dir, *WAREHOUSE_MODEL.tables.values())
    return write_and_read_parquet(
        check_vault(vault, WAREHOUSE_SUITES), new_scratch_path(spark, "vault-checks")
    )


_ANY = ">= 0"
_NONE = "= 0"
_TYPICAL = "BETWEEN 100 AND 1000"
_AMOUNT_LINKS = "dds_link_payment", "dds_link_user_billing_period_service_tariff"

# Vault checks in SQL, as (table, check name, column, metric expression, pass condition).
_VAULT_CHECKS = [
    *(
        check
        for name, table in WAREHOUSE_MODEL.tables.items()
        for key_column in table.columns[:1]
        for check in [
            (name, "row_count", "", "count(*)", _ANY),
            (name, "column_count", "", len(table.columns), _ANY),
            (name, "column_order", "", 0, _NONE),
            (name, "not_null", key_column, f"count(*) - count({key_column})", _NONE),
        ]
    ),
    *(
        (
            hub.table,
            "distinct_count",
            hub.key,
            f"count(DISTINCT {hub.key})",
            f"= count({hub.key})",
        )
        for hub in WAREHOUSE_MODEL.hubs
    ),
    *(
        (
            f"dds_hub_{entity}",
            "value_set",
            f"{entity}_key",
            set_differences_sql(norm(f"{entity}_key"), codes),
            _NONE,
        )
        for entity in ("pay_doc_type", "tariff", "device_id")
        for codes in [tuple(map(str.upper, expectations.CODE_COLUMNS[entity][1]))]
    ),
    (
        "dds_sat_service_details",
        "value_set",
        "title",
        set_differences_sql("title", expectations.ISSUE_TITLES),
        _NONE,
    ),
    *(
        (name, "values_between", "effective_from", out_of_range_count, _NONE)
        for name in ("dds_link_payment", "dds_sat_user_details", "dds_sat_pay_details")
        for out_of_range_count in [
            "count(*) FILTER (year(effective_from) NOT BETWEEN 2013 AND 2020)"
        ]
    ),
    *(
        (
            "dds_hub_user",
            f"{agg}_between",
            "user_key",
            f"{agg}(user_key::BIGINT)",
            in_range,
        )
        for agg in ("min", "max")
        for in_range in ["BETWEEN 1 AND 999999999999999999"]
    ),
    *((name, "mean_between", "sum", 'avg("sum")', _TYPICAL) for name in _AMOUNT_LINKS),
    *(
        (name, "median_between", "sum", 'median("sum"::DECIMAL(24,3))', _TYPICAL)
        for name in _AMOUNT_LINKS
    ),
]

DQ_VAULT_SUITES_SQL = with_shared_ctes(
    union_all(
        f"""
        SELECT * EXCLUDE (stored) FROM (
            SELECT '{table}' AS table_name, '{check}' AS check_name,
                nullif('{column}', '') AS column_name, CAST({metric} AS DOUBLE) AS observed,
                coalesce(({metric}) {condition}, false) AS success, count(*) AS stored
            FROM {table})"""
        for table, check, column, metric, condition in _VAULT_CHECKS
    ),
    **WAREHOUSE_TABLES,
)
