"""Filter documents using the results of a deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, length, struct

from vaultloom.llm.id_joins import join_by_id
from vaultloom.operators.keys import first_per_key
from vaultloom.session import checkpoint_with_metrics


def keep_representatives(
    docs: DataFrame, groups: DataFrame, representative_col: str
) -> DataFrame:
    """Drop the rows of `docs` that are represented by another document, preserving all columns.

    `groups` has one row with `doc_id` and `representative_col` for each row of `docs` that may be
    dropped. Among rows with the same id, the one with the longest text is kept. Rows with a null
    id cannot be matched and are all kept. Only ids that lose a row are joined to the texts.
    """
    affected_ids, metrics = checkpoint_with_metrics(
        groups.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col(representative_col)).alias("stays"),
            count("*").alias("rows"),
        )
        .where("NOT stays OR rows > 1"),
        affected=count("*"),
        repeated=count_if("stays"),
    )
    unaffected_docs = join_by_id(
        docs, affected_ids.select("doc_id"), metrics["affected"], "left_anti"
    )
    packed_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    duplicate_id_docs = join_by_id(
        packed_docs, affected_ids.where("stays"), metrics["repeated"], "left_semi"
    )
    deduplicated = first_per_key(
        duplicate_id_docs, ["doc_id"], [length("text").desc(), col("text")]
    )
    return deduplicated.select("row.*").unionByName(unaffected_docs)
