"""Staging: add business keys, hashes and audit columns to typed rows without a shuffle."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vaultloom.functions.hashing import (
    business_key,
    hash_key_text,
    hash_key,
    concat_key_columns,
)
from vaultloom.functions.years import (
    Years,
    timestamp_literal,
    next_year_start,
    time_in,
    year_in,
    year_start,
)
from vaultloom.operators.frames import conform_to_schema
from vaultloom.plans.model import Stage

_view_lock = threading.Lock()


def scheduled_load_date(year: int) -> Column:
    """Return a year's scheduled load date: midnight on 1 January of the following year."""
    return year_start(year + 1)


def row_year(df: DataFrame, spec: Stage) -> Column:
    """Return the year of each row, using the partition column if there is one."""
    return col("year") if _has_year_partition(df, spec) else F.year(spec.row_date)


def filter_by_years(df: DataFrame, spec: Stage, years: Years) -> DataFrame:
    """Filter rows to `years`, using partition pruning if possible or else predicate pushdown."""
    if _has_year_partition(df, spec):
        return df.where(year_in("year", years))
    return df.where(time_in(spec.row_date, years))


def _has_year_partition(df: DataFrame, spec: Stage) -> bool:
    """Return whether `df` has a `year` partition column.

    A `year` column declared by the stage does not count: it is feed data and could mean anything.
    """
    return "year" in df.columns and "year" not in spec.column_types()


def stage(df: DataFrame, spec: Stage, load_time: datetime | None = None) -> DataFrame:
    """Stage `df` with `load_time` as the load date, defaulting to each row's scheduled one."""
    load_date = (
        timestamp_literal(load_time)
        if load_time
        else next_year_start(row_year(df, spec))
    )
    conformed_df = conform_to_schema(
        df.withColumn("load_date", load_date), f"{spec.schema}, load_date timestamp"
    )
    return select_staged_columns(conformed_df, spec, spec.column_types())


def select_staged_columns(
    df: DataFrame, spec: Stage, columns: Iterable[str]
) -> DataFrame:
    """Derive the given staged `columns`. `df` must have their source columns and `load_date`."""
    key_sources = {f"{entity}_key": column for entity, column in spec.entities.items()}

    def derive_column(name: str) -> Column | str:
        if name in key_sources:
            return business_key(key_sources[name]).alias(name)
        if name in spec.hash_inputs:
            return hash_key(*spec.hash_inputs[name], numbers=spec.number_columns).alias(
                name
            )
        if name == "record_source":
            return lit(spec.record_source).alias(name)
        if name == "effective_from" and spec.effective_from:
            return col(spec.effective_from).alias(name)
        return name

    return df.select(*map(derive_column, columns))


def with_hash_inputs(
    staged: DataFrame, spec: Stage, hash_cols: Sequence[str]
) -> DataFrame:
    """Replace each hash column with its unhashed input text, which groups rows identically."""
    return staged.withColumns(
        {
            name: concat_key_columns(
                *spec.hash_inputs[name], numbers=spec.number_columns
            )
            for name in hash_cols
        }
    )


def apply_hashes(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Hash the input text columns produced by `with_hash_inputs`."""
    return df.withColumns({name: hash_key_text(name) for name in hash_cols})


def view_name(feed: str, years: Years) -> str:
    """Return `ods_v_<feed>_<year>`, or `ods_v_<feed>_<first>_<last>` for multiple years."""
    year_bounds = dict.fromkeys([min(years), max(years)])
    return "_".join(["ods_v", feed, *map(str, year_bounds)])


def publish_view(staged: DataFrame, feed: str, years: Years) -> DataFrame:
    """Create or replace a temporary view of the staged rows and return it."""
    with _view_lock:
        staged.createOrReplaceTempView(view_name(feed, years))
        return staged.sparkSession.table(view_name(feed, years))


def drop_view(spark: SparkSession, feed: str, years: Years) -> bool:
    """Drop a stage view and return whether it existed."""
    with _view_lock:
        return spark.catalog.dropTempView(view_name(feed, years))


@contextmanager
def published(
    staged: Mapping[str, DataFrame], years: Years
) -> Iterator[dict[str, DataFrame]]:
    """Publish a temporary view per feed and drop the views on exit, even after an error."""
    try:
        yield {feed: publish_view(df, feed, years) for feed, df in staged.items()}
    finally:
        for feed, df in staged.items():
            drop_view(df.sparkSession, feed, years)
