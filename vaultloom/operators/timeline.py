"""Skew-resistant window calculations that never sort a hot key in a single task.

A window partitioned by key sends each key to one task, which fails for a wholesale customer with
a third of all rows. A `Timeline` splits such hot keys into ten-minute slices and runs the window
per slice. Values carried between slices are computed from one summary row per slice and joined
back. Other keys are not split and cost one shuffle, as in a plain window. A slice that is itself
skewed, such as one holding a placeholder timestamp, is further range-partitioned into even parts.
Results are exact in every case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    unix_seconds,
    xxhash64,
)

from vaultloom.functions.names import quoted
from vaultloom.session import MAX_GROUP_ROWS, materialize

# A slice has at most 600,000 distinct milliseconds, and a key at most 52,704 slices a year.
SLICE_SECONDS = 600

# Any key outside the top N by row count holds under 0.01% of the rows and needs no splitting.
_MAX_HOT_KEYS = 10_000
_SAMPLES_AT_THRESHOLD = 100

# Gap between slice IDs, which reserves an ID for each range partition of a hot slice.
_SLICE_STEP = 1 << 24


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    Attributes:
        within: evaluates the function over the rows of one slice.
        summary: aggregates a slice's contribution to other slices, given each row's sort key.
        carried: computes the value carried into a slice from the other slices' summaries.
        combined: merges the `within` and `carried` values; the carried value may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column] = coalesce


def lag_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value.

    `value` must not be null; wrap a nullable column in a struct.
    """
    return WindowMeasure(
        within=lag(value).over,
        summary=lambda sort_key: max_by(value, sort_key),
        carried=lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value.

    `value` must not be null; wrap a nullable column in a struct.
    """
    return WindowMeasure(
        within=lead(value).over,
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda summary, window: lead(summary).over(window),
    )


def running_total(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(start, 0)),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        combined=lambda slice_sum, prior_sum: slice_sum + coalesce(prior_sum, lit(0)),
    )


def key_total(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over all rows of the key."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*full_frame)
        ),
        combined=lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys estimated to have more than `MAX_GROUP_ROWS` rows.

    The estimate only affects how the work is partitioned, never which rows are included.
    """
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max_rows)
    sample_df = df.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    hot_keys_df = (
        sample_df.groupBy("key").count().where(col("count") > max_rows * fraction)
    )
    return [row.key for row in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def _assign_range_slices(df: DataFrame, order_by: Iterable[str]) -> DataFrame:
    """Range-partition `df` and give each partition its own `_slice`.

    The result is materialized because the range boundaries are nondeterministic.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(num_partitions, *order_by)
    return materialize(
        partitioned_df.withColumn("_slice", col("_slice") + spark_partition_id())
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by non-null `keys` and ordered by `order`. Create with `Timeline.of`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        additive: Sequence[str] = (),
    ) -> Timeline:
        """Build a timeline from the rows whose `keys` are all non-null.

        The first `order_by` column must be a timestamp. Duplicates cannot be split by time, so a
        hot key's rows that differ only in the `additive` columns are aggregated into one row,
        summing those columns.
        """
        df = df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        hot_key_hashes = find_hot_key_hashes(df, keys)
        if not hot_key_hashes:
            return cls(df, keys, order_by, sliced=False)
        is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
        group_cols = [name for name in df.columns if name not in additive]
        slice_id = floor(unix_seconds(order_by[0]) / SLICE_SECONDS) * _SLICE_STEP
        slice_id = coalesce(slice_id, lit(-(1 << 62))).alias("_slice")
        sums = (F.sum(name).alias(name) for name in additive)
        hot_df = df.where(is_hot_key).groupBy(*group_cols).agg(slice_id, *sums)
        slices_df = df.where(is_hot_key).select(*keys, slice_id)
        if hot_slice_hashes := find_hot_key_hashes(slices_df, slices_df.columns):
            is_hot_slice = xxhash64(*slices_df.columns).isin(hot_slice_hashes)
            sort_cols = dict.fromkeys([*keys, *order_by, *group_cols])
            hot_df = hot_df.where(~is_hot_slice).union(
                _assign_range_slices(hot_df.where(is_hot_slice), sort_cols)
            )
        combined_df = df.where(~is_hot_key).unionByName(
            hot_df, allowMissingColumns=True
        )
        return cls(combined_df, keys, order_by, sliced=True)

    def where(self, condition: Column | str) -> Timeline:
        """Return a timeline filtered by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_measures(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure."""
        partition_cols = [*self.keys, "_slice"] if self.sliced else list(self.keys)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        if self.sliced:
            combined_cols = {
                name: measure.combined(col(name), col(f"_{name}"))
                for name, measure in measures.items()
            }
            joined_df = df.join(self._carried(measures), partition_cols, "left")
            df = joined_df.withColumns(combined_cols).select(*df.columns)
        return replace(self, rows=df)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = (
            self.rows.where(isnotnull("_slice"))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(m.summary(sort_key).alias(f"_{name}") for name, m in measures.items())
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        return summaries_df.withColumns(
            {
                f"_{name}": m.carried(col(f"_{name}"), window)
                for name, m in measures.items()
            }
        )
