"""Skew-tolerant operators for joining, filtering and deduplicating rows by key.

Every join here first reduces one side to one row per key, using map-side partial aggregation. The
skewed side is then either not shuffled at all, or shuffled in a way that adaptive query execution
(AQE) can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from vaultloom.session import MAX_BROADCAST_ROWS, checkpoint, checkpoint_with_metrics

_MAX_PARTITIONS = 1 << 24
_NARROW_ROW_BYTES = 64

# The `bloom_prefilter` bitmap has at most 2 ** 19 64-bit words, regardless of the number of keys.
_WORD_INDEX_BITS = 19


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Allow AQE to split skewed partitions in a shuffle join with `aggregated_df`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, but an
    aggregate on the join key would reuse its existing partitioning. Coalescing to more partitions
    than exist moves no data, but discards the known output partitioning.
    """
    return aggregated_df.coalesce(_MAX_PARTITIONS)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Prepare a DataFrame of narrow, fixed-width rows for a join with a large, skewed one.

    Broadcast it if `row_count` is within `MAX_BROADCAST_ROWS`; otherwise apply `allow_skew_join`.
    """
    if row_count == 0:
        return df.where("false")
    is_broadcastable = row_count <= MAX_BROADCAST_ROWS.of(df.sparkSession)
    return broadcast(df) if is_broadcastable else allow_skew_join(df)


def prepare_lookup(df: DataFrame, text: str | None = None) -> DataFrame:
    """Checkpoint and count `df`, then apply `broadcast_if_small`.

    `text` names an optional variable-length column. Its total size is converted to an equivalent
    number of narrow rows, which is used if it exceeds the actual row count.
    """
    return prepare_sized_lookup(df, text)[0]


def prepare_sized_lookup(
    df: DataFrame, text: str | None = None
) -> tuple[DataFrame, bool]:
    """Like `prepare_lookup`, but also return whether the lookup is small enough to broadcast."""
    text_bytes = octet_length(text) if text else lit(0)
    checkpointed, metrics = checkpoint_with_metrics(
        df, rows=count("*"), size=F.sum(text_bytes)
    )
    effective_rows = max(metrics["rows"], (metrics["size"] or 0) // _NARROW_ROW_BYTES)
    return broadcast_if_small(
        checkpointed, effective_rows
    ), effective_rows <= MAX_BROADCAST_ROWS.of(df.sparkSession)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` occur in `keys_df`, plus false positives for an exact join to drop.

    Only a single-hash Bloom filter is broadcast, so most non-matching rows never reach that join's
    shuffle. `keys` must have the same types on both sides, and matching is null-safe.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    word_index = shiftrightunsigned("_hash", 64 - _WORD_INDEX_BITS)
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    bitmap = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    broadcast_bitmap = broadcast(checkpoint(bitmap))
    return (
        df.select("*", key_hash).join(broadcast_bitmap, is_bit_set).select(*df.columns)
    )


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose hash key is not in `other`, including all with a null key column.

    Uses a left join and a filter, because a native anti-join would be pushed below the projection
    that computes the key. The hash would then be computed twice, and again for every comparison in
    a sort-merge join.
    """
    lookup = prepare_lookup(
        other.select(*keys).distinct().withColumn("_found", lit(True))
    )
    return (
        df.join(lookup, list(keys), "left").where("_found IS NULL").select(*df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to exactly one row per key, keeping the first according to `order_by`.

    Spark also applies the limit map-side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, key: str, time_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Return all rows tied for the latest `time_col` per non-null key, limited to `among` if given.

    Any number of rows can tie, so this joins back to the per-key maximum instead of ranking over a
    window. Only rows at or after the earliest of those maxima are rescanned, and they are not
    shuffled unless there are too many keys to broadcast.
    """
    if df.isEmpty():
        return df.where("false")
    key_times = df.select(key, time_col, lit(among is None).alias("_wanted"))
    if among is not None:
        key_times = key_times.union(among.select(key, lit(None), lit(True)))
    max_times = key_times.groupBy(key).agg(
        F.max(time_col).alias(time_col), F.max("_wanted").alias("_wanted")
    )
    latest_times, metrics = checkpoint_with_metrics(
        max_times.where("_wanted").select(key, time_col).dropna(),
        keys=count("*"),
        earliest=F.min(time_col).cast("string"),
    )
    recent_df = df.where(
        col(time_col) >= lit(metrics["earliest"]).cast(df.schema[time_col].dataType)
    )
    lookup = broadcast_if_small(latest_times, metrics["keys"])
    return recent_df.join(lookup, [key, time_col], "left_semi").select(*df.columns)
