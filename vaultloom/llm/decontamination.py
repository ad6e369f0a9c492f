"""Benchmark decontamination by n-gram matching with an Aho-Corasick automaton.

Texts are tokenised into words, with ASCII letters lower-cased and ASCII punctuation treated as
whitespace. Every word n-gram of every benchmark question and answer is added to the automaton,
which finds all matches in a single pass over a document (Aho and Corasick, "Efficient string
matching", 1975). Matches are then mapped back to the original text. Documents are never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from vaultloom.llm.batches import map_text
from vaultloom.llm.spans import merge_spans
from vaultloom.session import materialize

WINDOW_WORDS = 10

# An automaton uses up to 50 bytes of memory per byte of patterns.
MAX_AUTOMATON_BYTES = 4 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_SCAN_RESULT_TYPE = (
    f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find n-grams from the `fields` of `benchmark` (`item_id`) in `docs` (`doc_id`, `text`).

    Returns one row per input row, including duplicates and null ids, with `doc_id`, `n_words`,
    `n_hit` (matched word count), `item_ids` (sorted as strings) and `spans`. A span is a maximal run
    of matched words, given as word indices and as code point offsets into the original text, with
    exclusive ends.

    A field shorter than `ngram_size` words is a single pattern, and one without words matches
    nothing. Items with a null id still match but are omitted from `item_ids`. If the patterns exceed
    `max_automaton_bytes`, they are sharded across automata of about that size, with the same result.
    """
    scan_columns = _build_scan_columns(
        benchmark, fields, ngram_size, max_automaton_bytes
    )
    texts = docs.select("doc_id", "text")
    if len(scan_columns) == 1:
        results = texts.select("doc_id", scan_columns[0].alias("found")).select(
            "doc_id", "found.*"
        )
    else:
        results = _merge_scan_results(texts, scan_columns)
    hit_count_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return results.selectExpr(
        "doc_id", "n_words", f"{hit_count_sql} AS n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` match, preserving all columns."""
    first_filter, *other_filters = (
        size(scan["spans"]) == 0
        for scan in _build_scan_columns(
            benchmark, fields, ngram_size, max_automaton_bytes
        )
    )
    # Materialise between scans so that a task never holds more than one automaton in memory.
    return reduce(
        lambda df, is_clean: materialize(df).where(is_clean),
        other_filters,
        docs.where(first_filter),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad with spaces so only whole words match. Latin-1 maps each byte to one symbol."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _extract_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        benchmark.select(
            col("item_id").cast("string"), explode(array(*fields)).alias("text")
        )
        .select("item_id", words.alias("words"))
        .where(size("words") > 0)
        .select("item_id", explode(ngrams).alias("window"))
    )


def _build_scan_columns(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int, max_bytes: int
) -> list[Column]:
    """Broadcast one automaton per shard and return a column for each that scans `text`."""
    ngrams = _extract_ngrams(benchmark, fields, ngram_size)
    total_bytes = ngrams.agg(F.sum(octet_length("window"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / max_bytes)
    shard_id = pmod(xxhash64("item_id", "window"), lit(num_shards))
    sc = benchmark.sparkSession.sparkContext
    automata = (
        sc.broadcast(_build_automaton(ngrams.where(shard_id == shard).collect()))
        for shard in range(num_shards)
    )
    return [
        map_text(partial(_scan_text, automaton=automaton), _SCAN_RESULT_TYPE, "text")
        for automaton in automata
    ]


def _build_automaton(
    ngrams: Iterable[tuple[str | None, str]],
) -> ahocorasick.Automaton | None:
    ids_by_ngram: dict[str, set[str | None]] = defaultdict(set)
    for item_id, ngram in ngrams:
        ids_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        words = ngram.encode().split()
        automaton.add_word(
            _join_with_boundaries(words), (len(words), tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton if ids_by_ngram else None


def _scan_text(text: bytes, automaton: Broadcast) -> tuple[int, list[tuple], list[str]]:
    words = _tokenize(text)
    matches = (
        list(automaton.value.iter(_join_with_boundaries(words)))
        if automaton.value
        else []
    )
    if not matches:
        return len(words), [], []
    offsets, patterns = zip(*matches)
    word_end_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = (np.searchsorted(word_end_offsets, offsets) + 1).tolist()
    word_spans = merge_spans(
        sorted((end - length, end) for end, (length, _) in zip(ends, patterns))
    )
    char_spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    spans = [
        (first, end, char_spans[first][0], char_spans[end - 1][1])
        for first, end in word_spans
    ]
    return (
        len(words),
        spans,
        sorted({item_id for _, item_ids in set(patterns) for item_id in item_ids}),
    )


def _merge_scan_results(texts: DataFrame, scan_columns: Sequence[Column]) -> DataFrame:
    """Merge the results of several automata. Duplicate rows are grouped and then re-expanded."""
    key_columns = "doc_id", sha2("text", 256).alias("digest")
    shard_results = reduce(
        DataFrame.union,
        (texts.select(*key_columns, scan.alias("found")) for scan in scan_columns),
    )
    merged = shard_results.groupBy("doc_id", "digest", "found.n_words").agg(
        sort_array(flatten(collect_set("found.spans"))).alias("spans"),
        expr(
            "sort_array(array_distinct(flatten(collect_set(found.item_ids)))) AS item_ids"
        ),
        (count("*") / len(scan_columns)).cast("int").alias("rows"),
    )

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last
        for field in "end_word", "end":
            extended = extended.withField(field, greatest(last[field], span[field]))
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["first_word"] <= last["end_word"], merged_spans).otherwise(
            array_append(acc, span)
        )

    spans = aggregate("spans", array().cast(_SPANS_TYPE), merge_or_append)
    return merged.withColumn("spans", spans).select(
        "*", explode(sequence(lit(1), "rows"))
    )
