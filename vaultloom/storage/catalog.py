"""Register stored tables in the session catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vaultloom.functions.names import to_sql_literal


def ensure_schema_location(spark: SparkSession, schema_name: str) -> str:
    """Return a catalog schema's location, creating the schema at the default one if needed."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
    return spark.catalog.getDatabase(schema_name).locationUri


def check_table_ownership(spark: SparkSession, table_name: str, path: str) -> None:
    """Raise if the table exists but vaultloom did not register it for `path`. Call before writes."""
    if spark.catalog.tableExists(table_name) and spark.catalog.getTable(
        table_name
    ).description != _ownership_marker(path):
        raise ValueError(f"{table_name} already exists and is not the table in {path}")


def _ownership_marker(path: str) -> str:
    return f"Kept by vaultloom in {path}"


def publish(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    partition_column: str,
    partitions: Iterable[object],
) -> None:
    """Register an external table at `path` and sync it to exactly the given `partitions`."""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
        PARTITIONED BY ({partition_column})
        LOCATION {to_sql_literal(path)} COMMENT {to_sql_literal(_ownership_marker(path))}"""
    )
    desired = set(map(str, partitions))
    existing = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }

    def build_partition_specs(values: set[str]) -> list[str]:
        return [
            f"PARTITION ({partition_column} = {to_sql_literal(value)})"
            for value in sorted(values)
        ]

    if existing - desired:
        spark.sql(
            f"ALTER TABLE {table_name} DROP {', '.join(build_partition_specs(existing - desired))}"
        )
    if desired - existing:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(build_partition_specs(desired - existing))}"
        )
    spark.catalog.refreshTable(table_name)
