"""Tests for Golomb coding and exact deduplication, including forced hash collisions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring

from tests.llm.texts import create_documents_df, generate_text, sha256_hex
from tests.rows import row_multiset
from vaultloom.llm import exact_dedup, golomb
from vaultloom.llm.exact_dedup import Exchange, drop_duplicates, find_duplicates


@settings(max_examples=300)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 50)).map(sorted))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 2


@pytest.mark.parametrize(
    "exchange", [Exchange(spare_bits=0, block_rows=5), Exchange(30, 11)]
)
def test_duplicate_groups_are_exact_despite_hash_collisions(cramped, exchange):
    texts = {
        n: " " * (n % 3) + generate_text(n % 40 if n % 3 else "hot", 4)
        for n in range(90)
    }
    texts |= {
        90: None,
        91: "",
        92: "\t\n\v\f\r",
        93: "\u00a0",
        94: "a b",
        95: "A b",
        96: "ab",
    }
    normalized = {
        n: re.sub(r"[\x20\x09-\x0D]", "", text or "") for n, text in texts.items()
    }

    def build_expected_row(doc_id):
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        return (
            doc_id,
            keep_id,
            len(group),
            keep_id == doc_id,
            sha256_hex(normalized[doc_id]),
        )

    result_df = find_duplicates(create_documents_df(cramped, texts.items()), exchange)
    assert row_multiset(result_df) == dict.fromkeys(map(build_expected_row, texts), 1)


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    def first_byte_digest(content):
        return substring(content, 1, 1).alias("digest")

    monkeypatch.setattr(exact_dedup, "_digest", first_byte_digest)
    docs = create_documents_df(spark, enumerate(["ab", "a b", "ac", "ad", "ad", "b"]))
    actual = row_multiset(find_duplicates(docs), "doc_id", "keep_id", "group_size")
    expected = [(0, 1, 2), (1, 1, 2), (2, 2, 1), (3, 3, 2), (4, 3, 2), (5, 5, 1)]
    assert actual == dict.fromkeys(expected, 1)


def test_counts_and_deduplicates_repeated_rows_but_keeps_null_ids(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "a"), (3, "b")]
    )
    assert row_multiset(find_duplicates(docs).drop("text_sha256")) == {
        (1, 1, 3, True): 2,
        (2, 1, 3, False): 1,
        (None, None, 1, True): 2,
        (3, 3, 1, True): 1,
    }
    assert row_multiset(drop_duplicates(docs), "doc_id") == {1: 1, None: 2, 3: 1}
