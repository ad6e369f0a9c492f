"""Queries that run each operator on a full table of a corpus directory, hashing large outputs.

Where a result can be expressed in DuckDB, the equivalent SQL follows the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from vaultloom.llm import (
    corpus,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    page_labels,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from vaultloom.operators.keys import allow_skew_join


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity probability with a model trained without holdout labels."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = toxicity.train(docs, corpus.read_toxicity_training_labels(spark, sf_dir))
    is_holdout = corpus.is_toxicity_holdout().alias("held_out")
    return toxicity.classify(docs, model).select(
        "doc_id", is_holdout, "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component at Hamming radius 3."""
    groups = simhash.near_duplicate_groups(corpus.read(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and hash the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        corpus.read(spark, sf_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS i
    FROM texts
), passages AS (
    SELECT *, CASE WHEN i + 50 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS passage
    FROM numbered
), owners AS (
    SELECT passage, min(doc_id) AS first_id FROM passages GROUP BY passage
), judged AS (
    SELECT doc_id, i, word, bool_or(coalesce(first_id < doc_id, false)) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM passages LEFT JOIN owners USING (passage)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content with a model trained on labels derived from the markup."""
    pages = corpus.read(spark, sf_dir, "pages")
    model = html_extraction.train(page_labels.label_by_markup(pages))
    texts = html_extraction.extract(pages, model)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the one to keep in each group."""
    return exact_dedup.find_duplicates(corpus.read(spark, sf_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS original_length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best_first AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY original_length DESC, doc_id)
"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    contamination = decontamination.find_contamination(
        corpus.read(spark, sf_dir, "documents"), corpus.read(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, width, array_to_string(words[i : i + width - 1], ' ') AS passage
    FROM (SELECT item_id, words, least(len(words), 10) AS width,
                 unnest(range(1, greatest(len(words) - 8, 2))) AS i
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), doc_windows AS (
    SELECT doc_id, i, array_to_string(words[i : i + width - 1], ' ') AS passage
    FROM (SELECT doc_id, words, width, unnest(range(1, len(words) - width + 2)) AS i
          FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + width)) AS word
          FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout documents."""
    docs = corpus.read(spark, sf_dir, "documents")
    is_holdout = corpus.is_language_holdout()
    model = language_id.train(docs.where(~is_holdout), language_id.read_vocabulary())
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the corpus size."""
    plan = corpus.plan_default_mix(
        corpus.read(spark, sf_dir, "documents"), corpus.read(spark, sf_dir, "labels")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the default rules, falling back to host reputation."""
    labelled_pages = corpus.label_pages(
        corpus.read(spark, sf_dir, "pages"), corpus.read(spark, sf_dir, "labels")
    )
    return url_filter.classify_urls(labelled_pages, corpus.URL_RULES)
