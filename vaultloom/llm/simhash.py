"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed by a family of bit masks, constructed so that any two fingerprints within
the Hamming radius collide under at least one mask (Pagh, "Locality-sensitive hashing without false
negatives", 2016). No pair is missed, and each candidate is verified by its Hamming distance.

Fingerprints are deduplicated first. An oversized bucket is split with a second mask family over the
bits in which its members can still differ. At radius 3 that leaves at most 15 such bits, so no
bucket can exceed 32,768 members for any input. Tasks emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from vaultloom.llm.batches import map_text, find_run_starts
from vaultloom.llm.representatives import keep_representatives
from vaultloom.operators.components import connected_components
from vaultloom.operators.keys import prepare_lookup, allow_skew_join
from vaultloom.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_HAMMING_RADIUS = 6
MAX_BUCKET_SIZE = 512

_HASH_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text
    with no words hashes to 0.
    """
    return map_text(partial(_simhash, shingle_words=shingle_words), "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Null and blank texts get fingerprint 0, which is matched like any other. Duplicate rows get the
    same result. A row with a null id joins a group but does not determine its `component_id`.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), radius, max_bucket_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    return keep_representatives(docs, groups, "component_id")


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Label each (`doc_id`, `fingerprint`) row with the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. Buckets larger than
    `max_bucket_size` are split, which does not affect the result.
    """
    edges = _build_edges(
        fingerprints.select("fingerprint").distinct(), radius, max_bucket_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(
        allow_skew_join(components), "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = members.join(allow_skew_join(component_ids), "component")
    return labelled.select("doc_id", "fingerprint", "component_id")


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return supersets of `fixed_mask` such that any `radius` free bits are unset in at least one.

    Each free bit and each mask is assigned a non-zero binary vector of length `radius` + 1. A mask
    includes the bits whose vector has an odd dot product with its own. Any `radius` vectors are
    orthogonal to some non-zero vector, and the mask for that vector excludes all of their bits.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_HAMMING_RADIUS}")
    vectors = range(1, 2 << radius)
    free_bits = [
        1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1
    ]
    bit_vectors = list(
        zip(free_bits, cycle(random.Random(HASH_SEED).sample(vectors, len(vectors))))
    )
    return [
        fixed_mask
        | sum(
            bit for bit, vector in bit_vectors if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _mask_array_sql(masks: Iterable[int]) -> str:
    signed_masks = np.array(list(masks), np.uint64).view(np.int64)
    return f"array({', '.join(f'{mask}L' for mask in signed_masks)})"


def _build_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build edges (`a`, `b`) giving the same components as all distinct pairs within `radius`."""
    masks = covering_masks(radius)
    split_masks_sql = f"array({', '.join(_mask_array_sql(covering_masks(radius, mask)) for mask in masks)})"
    bucket_key = expr("fingerprint & mask")
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode({_mask_array_sql(masks)}) AS (number, mask)"
    ).withColumn("key", bucket_key)
    oversized_buckets = (
        entries.groupBy("number", "key").count().where(col("count") > max_bucket_size)
    )
    buckets = (
        entries.join(prepare_lookup(oversized_buckets), ["number", "key"], "left")
        .selectExpr(
            "fingerprint",
            f"explode(if(count IS NULL, array(mask), {split_masks_sql}[number])) AS mask",
        )
        .repartition("mask", bucket_key)
        .sortWithinPartitions(bucket_key, "mask")
    )
    return buckets.mapInArrow(
        partial(_build_spanning_forests, radius=radius), "a bigint, b bigint"
    )


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per sorted batch, buffering the last bucket as it may continue in the next."""
    fingerprints = masks = np.empty(0, np.int64)
    for batch in batches:
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        bucket_starts = find_run_starts(masks, fingerprints & masks)
        last_start = bucket_starts.max(initial=0)
        yield _build_spanning_forest(
            fingerprints[:last_start], np.diff(bucket_starts), radius
        )
        fingerprints = fingerprints[last_start:]
        masks = masks[last_start:]
    yield _build_spanning_forest(fingerprints, np.array([len(fingerprints)]), radius)


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            break
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matched_rows = rows[distances <= radius]
        roots = _union_sets(
            roots, node_indices[matched_rows], node_indices[matched_rows + offset]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left` and `right` pairwise and return each node's root (set minimum)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
