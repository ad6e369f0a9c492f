"""Corpus table readers and the default settings used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, crc32, regexp_extract, when

from vaultloom.llm import mixing
from vaultloom.llm.batches import configure_text_session
from vaultloom.llm.url_filter import UrlRule, url_path
from vaultloom.operators.keys import allow_skew_join

# Weights assigned to sources round-robin, and the sampling weight of each quality label.
SOURCE_WEIGHTS = (3, 1, 2)
GOOD_QUALITY_WEIGHT = 2.0
POOR_QUALITY_WEIGHT = 0.5

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return configure_text_session(spark).read.parquet(f"{corpus_dir}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out for toxicity evaluation."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out for language ID evaluation."""
    return _in_fold(2, 4)


def read_toxicity_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the toxicity classifier's training labels, excluding the holdout set."""
    return read(spark, corpus_dir, "labels").where(~is_toxicity_holdout())


def plan_default_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan the default data mix, weighting good documents above unlabelled and poor ones below."""
    label = col("quality")
    weight = when(label == 1, GOOD_QUALITY_WEIGHT).when(label == 0, POOR_QUALITY_WEIGHT)
    sizes = mixing.compute_document_sizes(
        docs, labels.select("doc_id", weight.alias("quality"))
    )
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `bad`, which flags documents labelled toxic or poor quality.

    The join key is the document id parsed from the leading digits of the last URL path segment.
    `bad` is null if the URL has no such id or the document has no label.
    """
    doc_id = regexp_extract(url_path("url"), r"/(\d+)[^/]*/?$", 1).try_cast("bigint")
    is_bad = bool_or((col("toxic") == 1) | (col("quality") == 0))
    doc_labels = labels.groupBy("doc_id").agg(is_bad.alias("bad"))
    keyed_pages = pages.select("page_id", "url", doc_id.alias("doc_id"))
    return keyed_pages.join(allow_skew_join(doc_labels), "doc_id", "left").drop(
        "doc_id"
    )
