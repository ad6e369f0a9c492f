"""Cheap approximate checks. Each scans its tables once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from vaultloom.functions.hashing import normalize
from vaultloom.functions.years import ALL_YEARS, Years
from vaultloom.operators.frames import explode_rows, union_with_label
from vaultloom.sources.feeds import Inputs
from vaultloom.storage.year_table import YearPartitionedTable

# 2 ** 15 registers: at most 32 KiB per sketch and a standard error of about 0.6%.
HLL_LOG_SIZE = 15

# About 200 KiB per sketch, with a rank error under 0.04% at 99% confidence.
KLL_SIZE = 8_192

# The error in a value's estimated count is less than 4 / TRACKED_VALUES of the row count.
TRACKED_VALUES = 3_000

# A large scan has too many tasks for one reducer to merge all their sketches, so they are
# pre-merged in this many buckets before the final aggregation.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS))


def _distinct_sketch(column: str) -> Column:
    # Hash first to support any data type and to count empty strings, which the sketch would ignore.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LOG_SIZE)


def distinct_sketches(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact `value_count` and a HyperLogLog `sketch` per group and `column_name`."""
    partial_sketches_df = (
        table.withColumn("lane", _merge_bucket())
        .groupBy(*keys, "lane")
        .agg(
            explode_rows(
                {
                    "column_name": name,
                    "values": count(name),
                    "sketch": _distinct_sketch(name),
                }
                for name in columns
            )
        )
    )
    return partial_sketches_df.groupBy("column_name", *keys).agg(
        F.sum("values").alias("value_count"), hll_union_agg("sketch").alias("sketch")
    )


def distinct_estimates(
    tables: Inputs, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute non-null counts and approximate distinct counts of each feed's `columns` by year."""
    sketches = {
        feed: distinct_sketches(tables[feed], ["year"], columns[feed])
        for feed in columns
    }
    estimate = hll_sketch_estimate("sketch")
    return (
        union_with_label("feed", sketches)
        .withColumn("distinct_estimate", estimate)
        .drop("sketch")
    )


def quantile_estimates(tables: Inputs, measures: Mapping[str, str]) -> DataFrame:
    """Estimate the median and 99th percentile of each feed's measure column by year."""

    def build_partial_sketches(feed: str) -> DataFrame:
        value = col(measures[feed])
        sketch = kll_sketch_agg_double(value.cast("double"), KLL_SIZE).alias("sketch")
        bucketed_df = (
            tables[feed].where(value.isNotNull()).withColumn("lane", _merge_bucket())
        )
        return bucketed_df.groupBy("year", "lane").agg(
            count("*").alias("values"), sketch
        )

    merged_df = (
        union_with_label(
            "feed", {feed: build_partial_sketches(feed) for feed in measures}
        )
        .groupBy("feed", "year")
        .agg(
            F.sum("values").alias("value_count"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
    )
    estimates = {
        f"{name}_estimate": kll_sketch_get_quantile_double("sketch", lit(quantile))
        for name, quantile in (("median", 0.5), ("p99", 0.99))
    }
    return merged_df.withColumns(estimates).drop("sketch")


def find_heavy_hitters(
    table: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the normalized values that make up at least `share` of a column's non-null values.

    The result is approximate and may include less frequent values, but none below `share / 2`.
    """
    threshold = 0.75 * share
    max_tracked = max(TRACKED_VALUES, math.ceil(16 / share))
    unpivoted = explode_rows(
        {"column_name": name, "value": normalize(name)} for name in columns
    )
    partial_sketches_df = (
        table.select(unpivoted)
        .where(isnotnull("value"))
        .withColumn("lane", _merge_bucket())
        .groupBy("column_name", "lane")
        .agg(
            count("*").alias("values"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
    )
    merge_sql = f"approx_top_k_combine(sketch, {max_tracked})"
    top_k_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("values").alias("value_count"),
        expr(f"approx_top_k_estimate({merge_sql}, {math.ceil(2 / share)})").alias(
            "leaders"
        ),
    )
    return top_k_df.select(
        "column_name",
        inline("leaders").alias("key_value", "count_estimate"),
        "value_count",
    ).where(col("count_estimate") >= threshold * col("value_count"))


class ActiveUserSketches:
    """Monthly HyperLogLog sketches for estimating active users over any range of months."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "month_start date, value_count bigint, sketch binary, year int"
        self.table = YearPartitionedTable(
            spark, f"{root}/monthly_user_sketches", schema
        )

    def summarize(self, traffic_df: DataFrame, years: Years = ALL_YEARS) -> None:
        """Rebuild and overwrite the sketches for `years` from the typed traffic data."""
        users_df = traffic_df.where(isnotnull("user_id"))
        monthly_df = users_df.withColumn("month_start", trunc("event", "month"))
        self.table.replace(
            distinct_sketches(monthly_df, ["year", "month_start"], ["user_id"]), years
        )

    def estimate(self, trailing_months: int = 12) -> DataFrame:
        """Return each month's record count and estimated monthly and trailing active users.

        The trailing window spans `trailing_months` months, up to and including that month.
        """
        month_offset = explode(sequence(lit(0), lit(trailing_months - 1)))
        is_same_month = col("later") == 0
        return (
            self.table.read()
            .withColumn("later", month_offset)
            .groupBy(add_months("month_start", "later").alias("month_start"))
            .agg(
                F.max(when(is_same_month, col("value_count"))).alias("record_count"),
                F.max(when(is_same_month, hll_sketch_estimate("sketch"))).alias(
                    "month_users"
                ),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_users"),
            )
            .where(isnotnull("record_count"))
        )
