"""Generate candidate passages and candidate pairs for passage-level deduplication.

Streaming every document through an automaton of every other would be quadratic. Hashing prunes that
work in two steps, but is never used to confirm a duplicate:

1. Each window is represented by its anchor, the minimum hash of the shorter n-grams in it
   (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors, and about
   sixteen consecutive windows share one. Only passages with a repeated anchor are kept.
2. Every window of those passages is hashed, and its passage is paired with an earlier one that
   contains the same hash.

In both steps each batch emits a given hash about once, so even a passage that appears in every
document does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    first,
    octet_length,
    size,
    sort_array,
)

from vaultloom.llm.batches import (
    flat_map,
    expand_group_indices,
    find_run_starts,
    iter_slices_by_bytes,
)
from vaultloom.llm.id_joins import join_by_id
from vaultloom.session import materialize, checkpoint_with_metrics

# Longer passages are split into overlapping ones, so that no single document can fill a shard.
MAX_PASSAGE_WINDOWS = 2048

_CHUNK_BYTES = 2 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class _WordHashes(NamedTuple):
    """The concatenated word hashes of a batch of texts, and the location of each full window."""

    hashes: np.ndarray
    positions: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Materialize passages (`doc_id`, `start`, `passage`, `size`) covering all repeated windows."""
    # These rows depend on the input order, which may differ when a task is retried. Materializing
    # them prevents the shuffle from mixing output from two attempts.
    schema = "anchor bigint, doc_id bigint, start int, windows int, recurs boolean"
    anchors = materialize(
        texts.mapInArrow(partial(_compute_anchors, window=window), schema)
    )
    is_repeated = count("*").over(Window.partitionBy("anchor")) > 1
    starts = collect_list("start")
    ends = collect_list(col("start") + col("windows"))
    ranges, metrics = checkpoint_with_metrics(
        anchors.withColumn("recurs", col("recurs") | is_repeated)
        .where("recurs")
        .groupBy("doc_id")
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        ),
        ranges=F.sum(size("starts")),
    )

    def extract_passages(
        doc_id: int, text: bytes, starts: list[int], ends: list[int]
    ) -> Iterator[tuple]:
        words = text.split()
        for range_start, range_end in zip(starts, ends):
            for start in range(range_start, range_end, MAX_PASSAGE_WINDOWS):
                stop = min(start + MAX_PASSAGE_WINDOWS, range_end) + window - 1
                yield doc_id, start, b" ".join(words[start:stop])

    candidate_docs = join_by_id(texts, ranges, metrics["ranges"] or 0, "inner")
    passages = flat_map(
        candidate_docs, extract_passages, "doc_id bigint, start int, passage binary"
    )
    return materialize(passages.withColumn("size", octet_length("passage")))


def find_candidate_pairs(passages: DataFrame, window: int) -> DataFrame:
    """Materialize pairs of a passage (`doc_id`, `start`) and a source (`source_id`, `source_start`).

    Any window that also occurs in a document with a lower id appears in one of its passage's
    sources.
    """
    hashes = passages.mapInArrow(
        partial(_compute_window_hashes, window=window),
        "hash bigint, doc_id bigint, start int, source_id bigint, source_start int",
    )
    window_spec = (
        Window.partitionBy("hash", "source_id")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pairs = hashes.select(
        "doc_id",
        "start",
        coalesce("source_id", first("doc_id").over(window_spec)).alias("source_id"),
        coalesce("source_start", first("start").over(window_spec)).alias(
            "source_start"
        ),
    )
    return materialize(pairs.where("source_id < doc_id").distinct())


def _split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in iter_slices_by_bytes(batch[text_col], _CHUNK_BYTES)
    )


def _hash_words(texts: pa.Array, window: int) -> _WordHashes:
    text_hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, t.as_py().split()), np.uint64)
        for t in texts
    ]
    counts = np.array([len(hashes) for hashes in text_hashes])
    rows, starts = expand_group_indices(np.maximum(counts - window + 1, 0))
    return _WordHashes(
        np.concatenate(text_hashes),
        (np.cumsum(counts) - counts)[rows] + starts,
        rows,
        starts,
    )


def _rolling_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of each word n-gram, computed from prefix sums modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), base, np.uint64))

    prefix_sums = np.cumulative_sum(
        word_hashes * powers(_HASH_MULTIPLIER), include_initial=True
    )
    shifted = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    return (shifted * powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))[: len(shifted)]).view(
        np.int64
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of `values`."""
    _, first_idx, inverse = np.unique(values, return_index=True, return_inverse=True)
    return first_idx[inverse]


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per run of windows sharing an anchor. `recurs` flags repeats within the chunk."""
    ngram_size = max(window * 2 // 5, 1)
    for chunk in _split_batches(batches, "text"):
        words = _hash_words(chunk["text"], window)
        min_hashes = _sliding_minimum(
            _rolling_hashes(words.hashes, ngram_size), window - ngram_size + 1
        )
        run_starts = find_run_starts(min_hashes[words.positions], words.rows)
        anchors = min_hashes[words.positions[run_starts]]
        doc_ids = chunk["doc_id"].to_numpy()[words.rows[run_starts]]
        first_idx = _first_occurrence_indices(anchors)
        # Later occurrences are already known to be repeats, so salt their keys to avoid skew.
        salt = (np.arange(len(first_idx)) - first_idx) * (doc_ids | 1)
        yield pa.record_batch(
            {
                "anchor": anchors + salt,
                "doc_id": doc_ids,
                "start": words.starts[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(words.rows)).astype(np.int32),
                "recurs": np.bincount(first_idx)[first_idx] > 1,
            }
        )


def _compute_window_hashes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each window hash with its passages from the first document in the chunk containing it.

    Passages from later documents are paired with one of those map-side and need no further lookup.
    """
    for chunk in _split_batches(batches, "passage"):
        chunk = chunk.sort_by("doc_id")
        words = _hash_words(chunk["passage"], window)
        hashes = _rolling_hashes(words.hashes, window)[words.positions]
        first_idx = _first_occurrence_indices(hashes)
        source_rows = words.rows[first_idx]
        doc_ids = chunk["doc_id"].to_numpy()
        needs_lookup = first_idx == np.arange(len(first_idx))
        same_doc_idx = np.flatnonzero(
            (source_rows != words.rows) & (doc_ids[source_rows] == doc_ids[words.rows])
        )
        _, unique_idx = np.unique(
            first_idx[same_doc_idx] * len(chunk) + words.rows[same_doc_idx],
            return_index=True,
        )
        needs_lookup[same_doc_idx[unique_idx]] = True
        emit_mask = needs_lookup.copy()
        emit_mask[find_run_starts(words.rows, source_rows)] = True
        passage_idx = words.rows[emit_mask]
        source_idx = pa.array(source_rows[emit_mask], mask=needs_lookup[emit_mask])
        yield pa.record_batch(
            {
                "hash": hashes[emit_mask],
                "doc_id": chunk["doc_id"].take(passage_idx),
                "start": chunk["start"].take(passage_idx),
                "source_id": chunk["doc_id"].take(source_idx),
                "source_start": chunk["start"].take(source_idx),
            }
        )
