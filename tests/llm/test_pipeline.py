"""Tests that each pipeline stage removes exactly the documents injected for that stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import generate_text, write_corpus
from tests.rows import row_multiset
from vaultloom.session import materialize


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    question = generate_text("question", 20)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)}
    # The insults are synthetic test data.
    toxic_texts = {
        n: f"{generate_text(n, 40)} grubsnout {generate_text(-n, 40)} mudwhelp"
        for n in range(100, 130)
    }
    injected_by_stage = {
        "toxicity": toxic_texts,
        "exact_dedup": {200: clean_texts[1], 201: clean_texts[2].replace(" ", "", 3)},
        "simhash_near_dedup": {300: clean_texts[3].upper()},
        "decontamination": {400: f"{generate_text(400, 50)}: {question.title()}"},
    }
    texts = clean_texts | {
        doc_id: text
        for cases in injected_by_stage.values()
        for doc_id, text in cases.items()
    }
    tables = {
        "documents": [(n, text, "aa", f"source{n % 3}") for n, text in texts.items()],
        "labels": [(n, 1, int(n in toxic_texts)) for n in range(10, 125)],
        "benchmark": [(1, question)],
    }
    corpus_dir = write_corpus(tmp_path, tables)

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = set(texts)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(injected_by_stage)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        expected_ids -= injected_by_stage[name].keys()
        assert (filtered_df.dtypes, row_multiset(filtered_df, "doc_id")) == (
            docs.dtypes,
            dict.fromkeys(expected_ids, 1),
        )
        docs = filtered_df
    # 150 rows weighted 3:1:2, with source0 capped at two epochs of its 34 documents.
    assert row_multiset(mix_stage(spark, docs, corpus_dir), "source") == {
        "source0": 68,
        "source1": 27,
        "source2": 55,
    }
