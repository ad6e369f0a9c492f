"""Tests for source mix targets against an iterative reference, and for sampling properties."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.texts import create_documents_df
from tests.rows import row_multiset, create_df, collect_dicts
from vaultloom.llm import mixing
from vaultloom.llm.id_joins import join_by_id

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            s
            for s in sizes
            if s not in capped and budget_per_weight * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {
                s: 2 * sizes[s] if s in capped else budget_per_weight * weights[s]
                for s in sizes
            }
        capped |= over_cap


def test_sources_meet_targets_regardless_of_partitioning(spark, cramped):
    sorted_sources = ["", "B", "a", "hot", "é", "\uffee", "🚀", None]
    rows = [
        (n, "w " * (n % 9), None, sorted_sources[n % 7] if n % 2 else "hot")
        for n in range(600)
    ]
    rows += [(600, None, None, "a"), (601, "one\ttwo\u00a0words", None, None)]
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def collect_plan(session):
        sizes_df = mixing.compute_document_sizes(create_documents_df(session, rows))
        plan_df = mixing.plan_mix(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, [3, 1, 2])
        )
        return sorted(collect_dicts(plan_df), key=lambda row: row["doc_id"])

    try:
        plan_rows = collect_plan(cramped)
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plan_rows == collect_plan(spark)
    assert [row["size"] for row in plan_rows] == [*(n % 9 for n in range(600)), 0, 2]

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(source_sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)))
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=4)
    for row in plan_rows:
        epochs = row["target"] // row["source_size"]
        assert row["copies"] in ({epochs, min(epochs + 1, 2)} if row["size"] else {0})


def test_sampling_favours_high_quality_and_excludes_unweighted_sources(spark):
    docs = create_documents_df(
        spark, [(n, "w", None, "web" if n < 3000 else "other") for n in range(4000)]
    )
    quality_rows = [(n, 4.0 * (n % 2)) for n in range(2000)]
    quality_df = create_df(spark, "doc_id bigint, quality double", quality_rows)
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0), ("absent", 5.0)])
    plan_df = mixing.plan_mix(
        mixing.compute_document_sizes(docs, quality_df),
        weights_df,
        mixing.MixBudget(total=0.1),
    )
    sample_counts = row_multiset(plan_df.where("copies > 0"), "source", "quality")
    assert sample_counts.total() == 400 and set(sample_counts) == {
        ("web", 1.0),
        ("web", 4.0),
    }
    assert 2.7 < sample_counts["web", 4.0] / sample_counts["web", 1.0] < 4.7


def test_apply_mix_emits_one_row_per_epoch(spark):
    plan_df = create_df(
        spark, "doc_id bigint, copies bigint", [(1, 0), (2, 2), (None, 1)]
    )
    plan_df = plan_df.selectExpr("*", "string(NULL) AS source", "1D AS quality")
    mix_df = mixing.apply_mix(
        create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")]), plan_df
    )
    assert row_multiset(mix_df, "text", "epoch") == {
        ("b", 1): 1,
        ("b", 2): 1,
        ("c", 1): 1,
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_mix_matches_plan_and_joins_only_scored_or_empty_documents(
    request, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    sources = ["hot", "hot", "a", "b", None]
    docs = create_documents_df(
        spark, [(n, "w " * (n % 49), None, sources[n % 5]) for n in range(1000)]
    )
    quality_rows = [(n, float(n % 4)) for n in range(100)]
    sizes_df = mixing.compute_document_sizes(
        docs, create_df(spark, "doc_id bigint, quality double", quality_rows)
    )
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [3, 1, 2])
    )
    joined_ids = set()

    def spy_join_by_id(df, lookup_df, lookup_count, how):
        joined_ids.update(row_multiset(lookup_df, "doc_id"))
        return join_by_id(df, lookup_df, lookup_count, how)

    monkeypatch.setattr(mixing, "join_by_id", spy_join_by_id)
    planned_copies = row_multiset(plan_df, "doc_id", "copies")
    expected = {
        (n, epoch + 1): 1 for n, copies in planned_copies for epoch in range(copies)
    }
    assert row_multiset(mixing.apply_mix(docs, plan_df), "doc_id", "epoch") == expected
    assert joined_ids and all(n < len(quality_rows) or n % 49 == 0 for n in joined_ids)
