"""Tests for SimHash fingerprints, mask coverage and clustering against an all-pairs reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.texts import create_documents_df, generate_text
from tests.rows import row_multiset, create_df
from vaultloom.llm import simhash


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint_by_hand(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def test_fingerprints_match_reference(spark):
    texts = [None, "", " \n", "One", "one TWO", "a b c d", "Ä\u00a0ö\vß x y"]
    texts += ["a " * 70_000, generate_text(1, 500)]
    result_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert dict(list(row_multiset(result_df))) == dict(
        enumerate(map(fingerprint_by_hand, texts))
    )


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = simhash.covering_masks(radius)
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert any(not mask & flipped_bits for mask in masks)


def test_refined_masks_preserve_coverage_and_bound_bucket_size():
    for mask in simhash.covering_masks(3):
        refined_masks = simhash.covering_masks(3, mask)
        assert min(refined.bit_count() for refined in refined_masks) >= 64 - 15
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        assert all(
            any(not refined & sum(bits) for refined in refined_masks)
            for bits in combinations(free_bits, 3)
        )


@pytest.mark.parametrize("crowded_bucket", [2, simhash.MAX_BUCKET_SIZE])
def test_clusters_match_all_pairs_reference(cramped, crowded_bucket):
    rng = Random(1)
    fingerprints = [0, 1 << 63, (1 << 64) - 1]
    while len(fingerprints) < 400:
        base_fingerprint = rng.choice(
            fingerprints if len(fingerprints) % 3 else fingerprints[:1]
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and component_ids[
            a
        ] != component_ids[b]:
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]

    fingerprints_df = create_df(
        cramped,
        "doc_id bigint, fingerprint bigint",
        enumerate(map(signed, fingerprints)),
    )
    result_df = simhash.group_fingerprints(fingerprints_df, 3, crowded_bucket)
    assert row_multiset(result_df, "doc_id", "component_id") == dict.fromkeys(
        enumerate(component_ids), 1
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("original", 3000)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (2, None),
        (3, ""),
        (9, generate_text(9, 50)),
    ]
    assert row_multiset(
        simhash.drop_near_duplicates(create_documents_df(spark, rows)), "doc_id"
    ) == {5: 1, 2: 1, 9: 1}
