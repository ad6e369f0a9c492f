"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, xxhash64

from vaultloom.operators.keys import prepare_lookup


def sample_per_class(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the smallest `doc_id` hashes for each `label_col` value.

    `df` should be narrow. A hash cutoff derived from each class's row count prefilters the rows,
    so only about twice the requested number are ranked, regardless of class size.
    """
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    cutoffs = df.groupBy(label_col).agg(
        ((2 * sample_size + 100) / count("*")).alias("_cutoff")
    )
    candidates = df.join(prepare_lookup(cutoffs), label_col).where(
        unit_hash <= col("_cutoff")
    )
    rank = row_number().over(Window.partitionBy(label_col).orderBy(unit_hash, "doc_id"))
    return (
        candidates.withColumn("_place", rank)
        .where(col("_place") <= sample_size)
        .select(*df.columns)
    )
