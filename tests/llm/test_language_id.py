"""Tests for the lattice against brute-force segmentation, and for held-out language ID accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import create_documents_df
from tests.rows import row_multiset
from vaultloom.llm import language_id, queries
from vaultloom.llm.lattice import Lattice, Trie

TOKENS = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(TOKENS)), 2).T


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = (
        (token_id, token)
        for token_id, token in enumerate(TOKENS)
        if word.startswith(token)
    )
    return [
        [token_id, *rest]
        for token_id, token in prefixes
        for rest in enumerate_segmentations(word[len(token) :])
    ]


@settings(max_examples=100)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(words, Trie(TOKENS))
    weights = np.arange(1.0, len(words) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(TOKENS))
    for word, weight in zip(words, weights):
        probs = [
            PROBABILITIES[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probs))
        for segmentation, prob in zip(enumerate_segmentations(word), probs):
            np.add.at(
                expected_counts, segmentation, weight * prob[0] / likelihoods[-1][0]
            )
    assert lattice.log_likelihoods(np.log(PROBABILITIES)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(PROBABILITIES[:, 0]), weights
    ) == pytest.approx(expected_counts)


def test_held_out_accuracy_meets_threshold(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out_df = (
        queries.languages(spark, sf_dir).where("held_out").join(docs, "doc_id")
    )
    match_counts = row_multiset(held_out_df.selectExpr("lang = lang_pred"))
    assert match_counts[True] / match_counts.total() >= 0.98


def test_prediction_uses_full_text_and_is_undetermined_without_letters(cramped):
    examples = [
        (1, "the weather is nice and the children are playing outside", "en"),
        (2, "погода хорошая и дети играют на улице", "ru"),
        (3, "12 + 34", "digits"),
        (4, "unlabelled", None),
    ]
    vocabulary = language_id.read_vocabulary()
    model = language_id.train(
        create_documents_df(cramped, examples), vocabulary, iterations=2
    )
    assert model.languages == ("en", "ru")
    expected = {
        None: "und",
        "": "und",
        "3.14 \u0301 🚀": "und",
        "THE CHILDREN!!": "en",
        "the weather " * 200 + "хорошая погода " * 2000: "ru",
        "дети" * 50_000: "ru",
    }
    predictions_df = language_id.identify_languages(
        create_documents_df(cramped, enumerate(expected)), model
    )
    assert set(
        row_multiset(predictions_df.selectExpr("doc_id", "lang_pred", "round(score)"))
    ) == {
        (doc_id, language, language != "und")
        for doc_id, language in enumerate(expected.values())
    }
