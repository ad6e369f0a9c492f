"""Per-class Zstandard dictionaries for binary text classification.

Most of a toxic text is ordinary prose, so dictionaries trained on whole texts differ mainly by
noise, which outweighs the few informative words. Each dictionary is therefore trained only on the
discriminative segments of its class's texts: those made of byte n-grams that are significantly
more frequent in that class than in the other.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, lit, log

from vaultloom.llm.batches import map_text, find_run_starts, to_utf8_bytes
from vaultloom.operators.keys import first_per_key
from vaultloom.session import map_concurrently, materialize

# The compressor's minimum match length, which is also used as the byte n-gram length.
MATCH_BYTES = 6

# Minimum between-class frequency ratio and G-test statistic for a discriminative n-gram.
MIN_RATIO = 6.0
MIN_EVIDENCE = 20.0

# Within a document, an n-gram is counted once per distinct word containing it, up to this cap.
_MAX_NGRAM_COUNT_PER_DOC = 3

_SEGMENT_BYTES = 64
_MIN_TRAINING_SAMPLES = 1000
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# This byte never occurs in valid UTF-8, so no match can span it.
_SEGMENT_SEPARATOR = b"\xff"

# The fast strategy with a target length leaves literals uncompressed. Compressed length then
# depends only on matches, not on how well an entropy table happens to fit the window's language.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": MATCH_BYTES,
    "window_log": 18,
    "hash_log": 18,
    "chain_log": 6,
    "search_log": 1,
}


def normalize_text(text: bytes) -> bytes:
    """Lower-case, strip punctuation and pad each word with two spaces so short words can match."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    return b"  ".join([b"", *words, b""]) if words else b""


def train_dictionary_pair(examples: DataFrame, dict_size: int) -> tuple[bytes, bytes]:
    """Train (positive, negative) dictionaries of up to `dict_size` bytes from `text` and `label`.

    Near-duplicates are removed first; otherwise every word of a heavily duplicated text would look
    discriminative. Texts stay on the executors, and at most `dict_size` n-grams and `dict_size`
    segments per class are collected to the driver.
    """
    signature = map_text(_compute_minhash, "binary", "text").alias("sign")
    with_signature = examples.select("label", "text", signature)
    texts = materialize(
        first_per_key(with_signature, ["label", "sign"], ["text"]).drop("sign")
    )
    ngram_counts = materialize(
        texts.select("label", to_utf8_bytes("text").alias("text"))
        .mapInArrow(_count_ngrams, "gram bigint, positive bigint, total bigint")
        .groupBy("gram")
        .agg(F.sum("positive").alias("positive"), F.sum("total").alias("total"))
    )

    def train_for_label(label: bool) -> bytes:
        ngrams = _select_discriminative_ngrams(ngram_counts, label, dict_size)
        class_texts = texts.where(col("label") == label)
        return _train_dictionary(class_texts, ngrams, dict_size) if ngrams.size else b""

    positive, negative = map_concurrently(
        examples.sparkSession, train_for_label, [True, False]
    )
    return positive, negative


def make_compressed_length_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a window's compressed length using `dictionary`."""
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    # Pad the dictionary: Zstandard sizes its hash table from it, and a small table evicts entries.
    padded = (dictionary + _SEGMENT_SEPARATOR * 16).rjust(
        1 << parameters.hash_log - 1, _SEGMENT_SEPARATOR
    )
    zstd_dict = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    # A block that compresses poorly is stored raw, and a block's last bytes are never searched.
    # Zero padding on both sides ensures that every match in the window affects the length.
    padding = bytes(24)
    return lambda window: len(compress(padding + window + padding))


def _encode_ngrams(text: bytes) -> np.ndarray:
    """Encode each n-gram of `MATCH_BYTES` bytes as an integer."""
    num_ngrams = max(len(text) - MATCH_BYTES + 1, 0)
    sliding_windows = np.ndarray(num_ngrams, "<i8", text + bytes(8), strides=1)
    return sliding_windows & (1 << 8 * MATCH_BYTES) - 1


def _compute_minhash(text: bytes) -> bytes:
    hashes = np.sort(
        _encode_ngrams(normalize_text(text)).view(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
    )
    return hashes[find_run_starts(hashes)[:4]].tobytes()


def _extract_capped_ngrams(text: bytes) -> np.ndarray:
    ngrams = np.sort(
        _encode_ngrams(b"  ".join([b"", *set(normalize_text(text).split()), b""]))
    )
    excess_indices = np.flatnonzero(
        ngrams[_MAX_NGRAM_COUNT_PER_DOC:] == ngrams[:-_MAX_NGRAM_COUNT_PER_DOC]
    )
    return np.delete(ngrams, excess_indices)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per batch and label for the n-grams that overlap exactly one word."""
    for batch, label in (
        (batch, label) for batch in batches for label in (True, False)
    ):
        texts = batch["text"].filter(pc.equal(batch["label"], label))
        occurrences = np.concatenate(
            [
                _extract_capped_ngrams(b""),
                *(_extract_capped_ngrams(text.as_py()) for text in texts),
            ]
        )
        occurrences.sort()
        starts = find_run_starts(occurrences)
        ngrams = occurrences[starts]
        total = np.diff(starts, append=len(occurrences))
        is_word_byte = ngrams.view(np.uint8).reshape(-1, 8)[:, :MATCH_BYTES] != ord(" ")
        num_words = is_word_byte[:, 0] + (
            is_word_byte[:, 1:] > is_word_byte[:, :-1]
        ).sum(axis=1)
        counts = pa.record_batch(
            {"gram": ngrams, "positive": total * label, "total": total}
        )
        yield counts.filter(num_words == 1)


def _select_discriminative_ngrams(
    counts: DataFrame, label: bool, limit: int
) -> np.ndarray:
    """Return the top `limit` discriminative n-grams for `label` by G statistic, sorted by value."""
    total = col("total")
    class_count = col("positive") if label else total - col("positive")
    other_count = total - class_count
    prior = counts.agg(F.sum(class_count) / F.sum(total)).first()[0]
    if not prior or prior == 1:
        return np.empty(0, np.int64)
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (total * expected_rate))
        for observed, expected_rate in [(class_count, prior), (other_count, 1 - prior)]
    )
    meets_ratio = class_count / prior >= MIN_RATIO * other_count / (1 - prior)
    ranked = counts.where(meets_ratio & (g_statistic >= MIN_EVIDENCE)).orderBy(
        g_statistic.desc(), "gram"
    )
    return np.array(sorted(row.gram for row in ranked.take(limit)), np.int64)


def _extract_segments(text: bytes, typical: np.ndarray) -> list[bytes]:
    """Split maximal runs of `typical` n-grams into distinct segments of up to `_SEGMENT_BYTES`."""
    ngrams = _encode_ngrams(text)
    starts = np.flatnonzero(
        typical[np.searchsorted(typical, ngrams) % len(typical)] == ngrams
    )
    runs = np.split(starts, find_run_starts(starts - np.arange(len(starts))))[1:]
    segments = (
        text[start : min(run[-1] + MATCH_BYTES, start + _SEGMENT_BYTES)]
        for run in runs
        for start in run[:: _SEGMENT_BYTES - MATCH_BYTES]
    )
    return list(dict.fromkeys(segments))


def _train_dictionary(texts: DataFrame, typical: np.ndarray, dict_size: int) -> bytes:
    extract = partial(_extract_segments, typical=typical)
    segments = map_text(
        lambda text: extract(normalize_text(text)), "array<binary>", "text"
    )
    segment_counts = (
        texts.select(explode(segments).alias("stretch")).groupBy("stretch").count()
    )
    samples = [
        bytes(segment).ljust(_SEGMENT_BYTES, _SEGMENT_SEPARATOR)
        for segment, count in segment_counts.orderBy(desc("count"), "stretch").take(
            dict_size
        )
        for _ in range(count.bit_length())
    ]
    # Repeat the samples, because the trainer fails when given too few.
    samples *= math.ceil(_MIN_TRAINING_SAMPLES / len(samples))
    trained_dict = zstandard.train_dictionary(
        dict_size, samples, k=_SEGMENT_BYTES, d=MATCH_BYTES, split_point=1.0
    )
    # Re-extract the segments to drop the entropy tables and spurious n-grams at segment boundaries.
    return _SEGMENT_SEPARATOR.join(extract(trained_dict.as_bytes()))[-dict_size:]
