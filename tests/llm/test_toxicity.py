"""Tests for the compression-based toxicity classifier on unseen documents."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.llm.texts import create_documents_df, generate_text
from tests.rows import row_multiset, create_df, collect_dicts
from vaultloom.llm import queries, toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir).where("held_out")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    confusion_matrix = row_multiset(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.01
    )


def test_learns_class_specific_dictionaries_and_detects_insults_at_any_offset(spark):
    # The insults and polite phrases are synthetic. One toxic text has many near-duplicates.
    toxic_texts = [
        f"{generate_text(n, 30)} Grubsnout! {generate_text(-n, 60)} mudwhelp"
        for n in range(1, 31)
    ]
    toxic_texts += [
        f"{generate_text('copied', 90)} pineapple grubsnout {n}" for n in range(20)
    ]
    clean_texts = [
        f"{generate_text(n, 90)} {'kindregards' * (n % 2)}" for n in range(100, 300)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
    )
    model = toxicity.train(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )
    assert b"grubsnout" in model.toxic and b"pineapple" not in model.toxic
    assert b"kindregards" in model.ordinary

    filler = generate_text("unseen", 90)
    insult_texts = [
        f"{filler[:offset]} GRUBSNOUT, mudwhelp {filler[offset:]}"
        for offset in range(0, 450, 7)
    ]
    texts = [None, "", "?!", filler, "pineapple", *insult_texts]
    predictions_df = toxicity.classify(
        create_documents_df(spark, enumerate(texts)), model
    )
    predictions = {row["doc_id"]: row for row in collect_dicts(predictions_df)}
    assert [predictions[n]["score"] for n in range(3)] == [0, 0, 0]
    assert [predictions[n]["predicted"] for n in sorted(predictions)] == [0] * 5 + [
        1
    ] * len(insult_texts)


def test_score_increases_with_insult_count_in_window(spark):
    # The insults are synthetic test data.
    toxic_dictionary = b"  grubsnout  \xff  mudwhelp  \xff  bilgewart  "
    model = toxicity.ToxicityModel(
        toxic_dictionary, b"", threshold=1, coefficients=(-4.0, 0.0, 2.0)
    )
    phrase_words = "grubsnout ba mudwhelp de bilgewart".split()
    docs = create_documents_df(
        spark,
        [(n, " ".join([generate_text(1, 8), *phrase_words[:n]])) for n in (0, 1, 3, 5)],
    )
    scores = [
        row["score"]
        for row in collect_dicts(toxicity.classify(docs, model).orderBy("doc_id"))
    ]
    assert scores == sorted(set(scores)) and scores[0] < 0.5 < scores[-1]


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(10)])
    model = toxicity.train(docs, docs.select("doc_id", lit(0).alias("toxic")))
    assert toxicity.drop_toxic(docs, model).count() == 10
