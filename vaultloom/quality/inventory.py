"""Row counts and control totals computed from stored tables to verify job output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, year

from vaultloom.functions.hashing import packed
from vaultloom.jobs.lake import USER_TRAFFIC_MART, Lake
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.operators.frames import literal_rows, union_by_name, union_with_label
from vaultloom.session import checkpoint, small_tasks

Tables = Mapping[str, DataFrame]

# The column summed to produce each lake table's control total.
_LAKE_CONTROL_COLUMNS = {
    "ods_billing": "sum",
    "ods_payment": "sum",
    "ods_traffic": "bytes_received",
    USER_TRAFFIC_MART: "max_received",
}


def load_year(load_date: str = "load_date") -> Column:
    """Return the year covered by a scheduled load, which is the year before its load date."""
    return year(load_date) - 1


def lake_control_totals(lake: Lake) -> DataFrame:
    """Compute the row count, distinct users and control total per lake table and non-empty year."""

    def read_control_values(table: str) -> DataFrame:
        column = _LAKE_CONTROL_COLUMNS.get(table)
        value = col(column) if column else lit(None)
        return lake.read(table).select(
            "year", "user_id", value.cast("bigint").alias("value")
        )

    return (
        union_with_label(
            "table_name", {table: read_control_values(table) for table in lake.tables}
        )
        .groupBy("table_name", "year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("value").alias("total"),
        )
    )


def vault_tables(vault: Vault) -> dict[str, DataFrame]:
    """Read each vault table, adding each row's load year as `year` and its hash key as `key`."""
    return {
        name: vault.read(name).withColumns(
            {"year": load_year(), "key": packed(table.key)}
        )
        for name, table in vault.model.tables.items()
    }


def warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the ODS tables, with the user ID as `key`, followed by `vault_tables`."""
    ods_tables = {
        f"ods_{stage.name}": warehouse.ods.read(stage.name).withColumn(
            "key", col(stage.entities["user"]).cast("string").cast("binary")
        )
        for stage in warehouse.vault.model.stages
    }
    return ods_tables | vault_tables(warehouse.vault)


def yearly_additions(tables: Tables, totals: Sequence[str] = ()) -> DataFrame:
    """Count rows and distinct keys, and sum the `totals` columns, per table and `year`."""
    projections = {
        name: df.select(
            "year", "key", *(column for column in totals if column in df.columns)
        )
        for name, df in tables.items()
    }
    additions_df = (
        union_with_label("table_name", projections)
        .groupBy("table_name", "year")
        .agg(
            count("*").alias("rows_added"),
            count_distinct("key").alias("key_count"),
            *(F.sum(column).alias(column) for column in totals),
        )
    )
    return _materialize_in_small_tasks(additions_df, tables)


def _materialize_in_small_tasks(metrics_df: DataFrame, tables: Tables) -> DataFrame:
    """Materialize `metrics_df`, with enough tasks even if every key in `tables` is unique."""
    row_count = union_by_name(df.select("key") for df in tables.values()).count()
    with small_tasks(metrics_df.sparkSession, row_count):
        return checkpoint(metrics_df)


def table_totals(tables: Tables) -> DataFrame:
    """Count rows and distinct keys per table, including empty tables."""
    return _materialize_in_small_tasks(_aggregate_totals(tables), tables)


def _aggregate_totals(tables: Tables) -> DataFrame:
    keys_df = union_with_label(
        "table_name", {name: df.select("key") for name, df in tables.items()}
    )
    names_df = literal_rows(
        keys_df.sparkSession, ({"table_name": name} for name in tables)
    )
    return (
        union_by_name([keys_df.withColumn("stored", lit(True)), names_df])
        .groupBy("table_name")
        .agg(
            count("stored").alias("row_count"), count_distinct("key").alias("key_count")
        )
    )


def snapshot_row_counts(tables: Tables, column: str) -> DataFrame:
    """Return each table's row count as `column`, checkpointed so later writes cannot change it."""
    return checkpoint(
        _aggregate_totals(tables).select("table_name", col("row_count").alias(column))
    )


def snapshot_yearly_row_counts(tables: Tables, label: str, column: str) -> DataFrame:
    """Like `snapshot_row_counts`, but per non-empty year, with the table name in column `label`."""
    years_df = union_with_label(
        label, {name: df.select("year") for name, df in tables.items()}
    )
    return checkpoint(years_df.groupBy(label, "year").agg(count("*").alias(column)))
