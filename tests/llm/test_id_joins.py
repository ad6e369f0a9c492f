"""Tests that ID joins match plain joins and that per-class samples are bounded and deterministic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from tests.rows import row_multiset
from vaultloom.llm.id_joins import join_by_id
from vaultloom.llm.sampling import sample_per_class


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_plain_join(cramped, capsys, how):
    columns = "nullif(id, 5) AS doc_id", "id AS number", "1 AS bitmap"
    docs = cramped.range(-3000, 3000).selectExpr(*columns)
    lookup_df = cramped.range(-4000, 4000, 3).selectExpr(
        "int(id) AS doc_id", "id * 2 AS fact"
    )
    joined_df = join_by_id(docs, lookup_df, lookup_df.count(), how)
    joined_df.explain()
    assert "getbit" in capsys.readouterr().out
    assert row_multiset(joined_df) == row_multiset(docs.join(lookup_df, "doc_id", how))


def test_sample_selects_smallest_hashes_per_class(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 7 AS rare")
    majority_sample_df = df.where("NOT rare").orderBy(xxhash64("doc_id")).limit(20)
    assert row_multiset(sample_per_class(df, "rare", 20)) == row_multiset(
        majority_sample_df.union(df.where("rare"))
    )
