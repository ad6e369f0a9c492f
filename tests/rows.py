"""Helpers for creating small DataFrames and collecting them as plain Python values."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import normalize_arrow_schema
from vaultloom.sources.feeds import Source

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal": pa.decimal128(18, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    column_types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in re.findall(r"(\w+) (\w+)", schema)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame via `create_arrow_table`. Timestamps are in UTC."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_raw_df(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Create a DataFrame with the source's raw schema. `landed_at` defaults to 2020-06-01."""
    return create_df(
        spark,
        source.schema,
        [{"landed_at": datetime(2020, 6, 1)} | row for row in rows],
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes."""
    return normalize_arrow_schema(df.toArrow()).to_pylist()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each tuple of `columns`, or of each value for a single column."""
    selected_df = df.select(*columns) if columns else df
    tuples = (tuple(record.values()) for record in collect_dicts(selected_df))
    return Counter(row if len(row) > 1 else row[0] for row in tuples)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def md5_hex(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
