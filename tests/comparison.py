"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query over the tables in `data_dir` and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def normalize_arrow_schema(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        _sort_rows(normalize_arrow_schema(table)) for table in (actual, expected)
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            tolerance = pc.multiply(pc.max_element_wise(pc.abs(right), 1.0), 1e-9)
            is_equal = pc.less_equal(pc.abs(pc.subtract(left, right)), tolerance)
        else:
            is_equal = pc.equal(left, right)
        is_equal = pc.coalesce(is_equal, pc.and_(left.is_null(), right.is_null()))
        mismatch_idx = pc.index(is_equal, False).as_py()
        assert (
            mismatch_idx < 0
        ), f"{actual.take([mismatch_idx]).to_pylist()} != {expected.take([mismatch_idx]).to_pylist()}"
