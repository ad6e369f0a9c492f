"""Tests for suffix automata and substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import create_documents_df, generate_text
from tests.rows import collect_dicts
from vaultloom.llm import suffix_automaton
from vaultloom.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings


def reference_removed_words(texts, window):
    first_doc_by_ngram, removed_positions = {}, {}
    for doc_id in sorted(texts):
        words, removed_positions[doc_id] = (texts[doc_id] or "").split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions[doc_id].update(range(start, start + window))
    return removed_positions


def get_covered_positions(spans):
    return {position for start, end in spans for position in range(start, end)}


@settings(max_examples=500)
@given(
    st.lists(st.text("ab", max_size=25).map(" ".join), max_size=5), st.integers(1, 6)
)
def test_automaton_finds_ngrams_repeated_from_earlier_documents(texts, window):
    automaton = suffix_automaton.build(
        (n, text.encode()) for n, text in enumerate(texts)
    )
    actual = {
        n: get_covered_positions(
            suffix_automaton.find_repeated_spans(automaton, n, text.encode(), window)
        )
        for n, text in enumerate(texts)
    }
    assert actual == reference_removed_words(dict(enumerate(texts)), window)


@pytest.mark.parametrize(
    "window, sharding",
    [
        (50, ShardingConfig()),
        (7, ShardingConfig(shard_bytes=2000, broadcast_bytes=8000, stream_bytes=1500)),
    ],
)
def test_substring_removal_matches_reference(cramped, window, sharding):
    rng = Random(window)
    word_pool = generate_text("pool", 6 * window).split()

    def generate_overlapping_text(seed):
        starts = (rng.randrange(len(word_pool)) for _ in range(rng.randint(0, 4)))
        passages = (
            " ".join(word_pool[start : start + window + rng.randint(-2, 9)])
            for start in starts
        )
        return f" {generate_text(seed, rng.randint(0, 3))}\n".join(passages)

    long_text = generate_text("long", 5000)
    texts = {
        rng.randint(-(10**15), 10**15): generate_overlapping_text(seed)
        for seed in range(60)
    }
    texts |= {
        0: None,
        1: long_text,
        2: f"start {long_text} end",
        3: "la " * 200,
        4: "la " * window,
    }
    expected = reference_removed_words(texts, window)
    results = collect_dicts(
        remove_duplicate_substrings(
            create_documents_df(cramped, texts.items()), window, sharding
        )
    )
    assert len(results) == len(texts)
    for row in results:
        words, removed_positions = (texts[row["doc_id"]] or "").split(), expected[
            row["doc_id"]
        ]
        assert (
            get_covered_positions(span.values() for span in row["spans"])
            == removed_positions
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert row["text"].split() == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


def test_length_threshold_is_exact_and_line_breaks_are_preserved(spark):
    words = generate_text("quote", 50).split()
    full_passage = " ".join(words)
    short_passage = " ".join(words[:49])
    rows = [
        (1, f"{full_passage} {full_passage}"),
        (2, f"Title\n\n{full_passage}\nEnd"),
        (3, f"{short_passage} !"),
    ]
    rows.append((None, full_passage))
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(
            remove_duplicate_substrings(create_documents_df(spark, rows))
        )
    }
    assert actual == dict(rows) | {2: "Title\n\nEnd"}
