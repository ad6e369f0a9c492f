"""General-purpose DataFrame and schema utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from vaultloom.functions.names import quoted

Schema = StructType | str

_parse_schema = cache(StructType.fromDDL)


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a `StructType`, or return a `StructType` unchanged."""
    return (
        StructType(list(_parse_schema(schema))) if isinstance(schema, str) else schema
    )


def _cast_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(_cast_sql(quoted(field.name), field) for field in to_struct_type(schema))
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = ", ".join(_cast_sql("NULL", field) for field in to_struct_type(schema))
    return spark.sql(f"SELECT {columns} WHERE false")


def get_spark_session(dfs: Mapping[str, DataFrame]) -> SparkSession:
    """Return the SparkSession that the given DataFrames belong to."""
    return next(iter(dfs.values())).sparkSession


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but prepend `label_col` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that expands each input row into `rows` of columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an optimizer barrier so that expensive derived `columns` are not recomputed on each use.

    Catalyst inlines a column's expression into the filters and anti-joins that it pushes down,
    where a hash would even be recomputed for every sort comparison. It never pushes them through
    a generator's output, and exploding a single-element array leaves the rows unchanged.
    """
    other_cols = (quoted(name) for name in df.columns if name not in columns)
    generator_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return df.selectExpr(*other_cols, generator_expr).selectExpr(
        *map(quoted, df.columns)
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as labels a report must show even without data."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def combine_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries that each have one row per key, using null-safe key matching."""
    combined = union_by_name(summaries)
    if len(summaries) == 1:
        return combined
    agg_exprs = (
        F.max(name).alias(name) for name in combined.columns if name not in keys
    )
    return combined.groupBy(*keys).agg(*agg_exprs)
