"""Tests for benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import re

import pytest

from tests.llm.texts import create_documents_df, generate_text
from tests.rows import row_multiset, create_df, collect_dicts
from vaultloom.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION_WORDS = generate_text("question", 16).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION_WORDS), "Forty-two"),
    (10, " ".join(QUESTION_WORDS[3:]), None),
    (11, "Où est Ça?", "???"),
    (None, "unnumbered item", ""),
]
TEXTS = [
    None,
    " ".join(QUESTION_WORDS[:9]),
    "🚀 " + ",\n".join(QUESTION_WORDS[:10]).upper() + " …",
    f"x{' '.join(QUESTION_WORDS)} forty two; and again FORTY_TWO",
    "où est ça, où est Ça",
    "an unnumbered item",
    "fortytwo or forty twos",
]


def words_of(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_contamination(text):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in filter(None, map(words_of, fields)):
            ngram_size = min(len(field_words), 10)
            ngrams = [
                field_words[start : start + ngram_size]
                for start in range(len(field_words) - ngram_size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + ngram_size] in ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids.add(item_id)
    return words, hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 250])
def test_hits_and_span_offsets_match_reference(spark, automaton_bytes):
    docs = create_documents_df(spark, [*enumerate(TEXTS)] * 2)
    benchmark_df = create_df(
        spark, "item_id bigint, question string, answer string", BENCHMARK_ITEMS
    )
    args = docs, benchmark_df, ["question", "answer"], 10, automaton_bytes
    results = collect_dicts(find_contamination(*args))
    assert len(results) == 2 * len(TEXTS)
    for row in results:
        text = TEXTS[row["doc_id"]]
        words, hit_positions, item_ids = reference_contamination(text)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        for word_start, word_end, char_start, char_end in (
            span.values() for span in row["spans"]
        ):
            assert hit_positions.issuperset(
                range(word_start, word_end)
            ) and hit_positions.isdisjoint([word_start - 1, word_end])
            assert words_of(text[char_start:char_end]) == words[word_start:word_end]
            assert words_of(text[char_start]) and words_of(text[char_end - 1])
    assert row_multiset(drop_contaminated(*args), "doc_id") == {0: 2, 1: 2, 6: 2}
