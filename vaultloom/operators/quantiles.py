"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` collect all distinct values of a group in one task's memory.
This module first compacts groups with too many distinct values: it builds a histogram and
collapses each bin that contains no target rank into a single weighted point. Compaction preserves
the target ranks and their values, and repeats until the remaining data is small enough to sort.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct

from vaultloom.operators.keys import allow_skew_join
from vaultloom.session import MAX_GROUP_ROWS, checkpoint, materialize

HISTOGRAM_BINS = 1 << 14


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the `occurrences` of each value per group, including nulls, and checkpoint for reuse."""
    return checkpoint(df.groupBy(*keys, value_col).agg(count("*").alias("occurrences")))


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles from the output of `value_counts`.

    Returns one row per group that has non-null values, with one column per named quantile.
    Quantile q is the value at position q * (n - 1) in sorted order, interpolated linearly.
    """
    # Scale decimals to whole numbers so that interpolation adds no floating-point error.
    scale_factor = 10 ** getattr(counts_df.schema[value_col].dataType, "scale", 0)
    points_df = counts_df.where(isnotnull(value_col)).select(
        struct(*keys, lit(True).alias("_any")).alias("group"),
        (col(value_col) * scale_factor).cast("double").alias("value"),
        "occurrences",
        lit(0.0).alias("stretch"),
    )
    max_rows = MAX_GROUP_ROWS.of(counts_df.sparkSession)
    while (
        not _summarize_ranges(points_df)
        .where(f"points > {max_rows} AND low < high")
        .isEmpty()
    ):
        points_df = materialize(_compact_points(points_df, quantiles.values()))

    def interpolate(quantile: float) -> Column:
        position = _quantile_position_sql(quantile)
        lower, upper = (
            f"max(if({predicate}, value, NULL))"
            for predicate in _rank_predicates(quantile)
        )
        interpolated = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
        return expr(f"if({lower} = {upper}, {lower}, {interpolated}) / {scale_factor}")

    quantile_cols = (
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    )
    quantiles_df = (
        _with_cumulative_counts(points_df).groupBy("group", "size").agg(*quantile_cols)
    )
    return quantiles_df.select(
        *(col("group")[key].alias(key) for key in keys), *quantiles
    )


def _quantile_position_sql(quantile: float) -> str:
    return f"((size - 1) * double({quantile}))"


def _rank_predicates(quantile: float) -> list[str]:
    """Return SQL predicates matching the points that contain a quantile's floor and ceiling ranks.

    The predicates use the columns added by `_with_cumulative_counts`.
    """
    ranks = (
        f"{round_fn}({_quantile_position_sql(quantile)})"
        for round_fn in ("floor", "ceil")
    )
    return [f"{rank} BETWEEN so_far - occurrences AND so_far - 1" for rank in ranks]


def _with_cumulative_counts(points_df: DataFrame) -> DataFrame:
    """Add each group's total count (`size`) and cumulative count (`so_far`)."""
    window = Window.partitionBy("group").orderBy("value")
    start = Window.unboundedPreceding
    frame_ends = {"so_far": Window.currentRow, "size": Window.unboundedFollowing}
    count_sum = F.sum("occurrences")
    return points_df.withColumns(
        {
            name: count_sum.over(window.rowsBetween(start, end))
            for name, end in frame_ends.items()
        }
    )


def _summarize_ranges(points_df: DataFrame) -> DataFrame:
    """Return the bounds and point count of each value range (`stretch`).

    A range initially covers a whole group, and afterwards one bin of the previous histogram.
    """
    return points_df.groupBy("group", "stretch").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("points"),
    )


def _compact_points(points_df: DataFrame, quantiles: Collection[float]) -> DataFrame:
    # Range endpoints get their own bins, so even a range with infinite bounds shrinks.
    fraction = (
        "coalesce(nanvl(try_divide(value / 2 - low / 2, high / 2 - low / 2), NULL), 0)"
    )
    bin_index = expr(f"""
        CASE value WHEN low THEN -1 WHEN high THEN {HISTOGRAM_BINS + 1}
        ELSE floor({fraction} * {HISTOGRAM_BINS}) END""")
    bin_keys = ["group", "stretch", "bin"]
    binned_df = points_df.join(
        allow_skew_join(_summarize_ranges(points_df)), bin_keys[:2]
    ).withColumn("bin", bin_index)
    weight = F.sum("occurrences").alias("occurrences")
    bins_df = materialize(
        _with_cumulative_counts(
            binned_df.groupBy(bin_keys).agg(F.min("value").alias("value"), weight)
        )
    )
    has_target_rank = expr(
        " OR ".join(
            predicate
            for quantile in quantiles
            for predicate in _rank_predicates(quantile)
        )
    )
    retained_df = binned_df.join(
        bins_df.where(has_target_rank).select(*bin_keys, col("value").alias("start")),
        bin_keys,
    )
    collapsed_df = bins_df.where(~has_target_rank).withColumn("start", col("value"))
    columns = "group", "value", "occurrences", col("start").alias("stretch")
    return retained_df.select(*columns).union(collapsed_df.select(*columns))
