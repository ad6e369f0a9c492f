"""Remove passages that already occur in an earlier document, using suffix automata.

The earlier occurrences of all candidate passages form the reference set, which is hash-partitioned
into shards of bounded size. A suffix automaton is built for each shard. Each passage is streamed
through the automata of the shards it is routed to, and its matching statistics give the maximal
spans to remove. The automata compare actual words, so hash collisions cannot cause false removals.

The most heavily queried automata are broadcast, up to a measured size limit, so their passages need
no shuffle. The reference set grows with the corpus, so the remaining shards are cogrouped with
their passages in a shuffle.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from vaultloom.llm import suffix_automaton
from vaultloom.llm.batches import flat_map, iter_batch_rows, to_utf8_bytes
from vaultloom.llm.id_joins import join_by_id
from vaultloom.llm.passages import find_candidate_pairs, find_candidate_passages
from vaultloom.llm.spans import merge_spans
from vaultloom.operators.keys import prepare_lookup
from vaultloom.session import checkpoint, materialize, checkpoint_with_metrics

WINDOW_WORDS = 50

_PASSAGE_KEY = ["doc_id", "start"]
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_SPAN_TYPE = pa.struct({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    spans array<struct<start: int, end: int>>"""


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding limits, in bytes of text. They do not affect the result.

    A shard holds about `shard_bytes`, and its automaton uses roughly 80 times that in memory.
    Broadcast shards total at most `broadcast_bytes`. Every other shard is replicated once per
    `stream_bytes` of passages routed to it.
    """

    shard_bytes: int = 256 << 10
    broadcast_bytes: int = 4 << 20
    stream_bytes: int = 16 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove each run of `window` words that also occurs in a document with a smaller id.

    For each row of `docs` (`doc_id`, `text`), returns `doc_id`, the remaining `text` with its
    original whitespace, `n_words`, `n_removed`, and the removed `spans` as half-open word ranges.
    Windows are matched against the original input, and repeats within one document are kept. Null
    text has no words and becomes an empty string. Rows with the same id lose the same spans; rows
    with a null id are excluded from matching.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    repeated_spans = _find_repeated_spans(
        texts.where("doc_id IS NOT NULL"), window, sharding
    )
    spans, metrics = checkpoint_with_metrics(
        repeated_spans.groupBy("doc_id").agg(
            collect_set(array("start", "end")).alias("spans")
        ),
        spans=F.sum(size("spans")),
    )
    texts_with_spans = join_by_id(texts, spans, metrics["spans"] or 0, "left")
    return flat_map(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


def _remove_spans(
    doc_id: int, text: bytes, spans: list[list[int]] | None
) -> Iterator[tuple]:
    """Remove the words in `spans` from `text`, along with their trailing whitespace."""
    n_words = len(text.split())
    clipped_spans = (
        (start, min(end, n_words)) for start, end in spans or () if start < n_words
    )
    removed_spans = merge_spans(sorted(clipped_spans))
    if removed_spans:
        offsets = [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
        boundaries = [
            0,
            *(offsets[index] for span in removed_spans for index in span),
            len(text),
        ]
        text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    n_removed = sum(end - start for start, end in removed_spans)
    yield doc_id, text.decode(errors="replace"), n_words, n_removed, removed_spans


def _find_repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Find repeated spans, planning shards from passage sizes only and joining the text in last."""
    passages = find_candidate_passages(texts, window)
    candidate_pairs = find_candidate_pairs(passages, window)
    sizes = passages.select(*_PASSAGE_KEY, "size")
    sources = (
        candidate_pairs.select("source_id", "source_start")
        .toDF(*_PASSAGE_KEY)
        .distinct()
    )
    sources, metrics = checkpoint_with_metrics(
        sources.join(sizes, _PASSAGE_KEY), size=F.sum("size")
    )
    n_shards = math.ceil((metrics["size"] or 1) / sharding.shard_bytes)

    def assign_shard(*columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(n_shards)).alias("shard")

    reference = sources.select("*", assign_shard(*_PASSAGE_KEY))
    routes = checkpoint(
        candidate_pairs.select(
            *_PASSAGE_KEY, assign_shard("source_id", "source_start")
        ).distinct()
    )
    query_sizes = (
        routes.join(sizes, _PASSAGE_KEY)
        .groupBy("shard")
        .agg(F.sum("size").alias("demand"))
    )
    shard_sizes = reference.groupBy("shard").agg(F.sum("size").alias("size"))
    shard_stats = materialize(query_sizes.join(shard_sizes, "shard"))
    is_broadcast = col("shard").isin(_shards_to_broadcast(shard_stats, sharding))

    def join_texts(shard_filter: Column) -> Iterator[DataFrame]:
        for assignments in reference, routes:
            lookup = prepare_lookup(
                assignments.where(shard_filter).select(*_PASSAGE_KEY, "shard")
            )
            yield passages.drop("size").join(lookup, _PASSAGE_KEY)

    return _match_broadcast(*join_texts(is_broadcast), window).union(
        _match_shuffled(
            *join_texts(~is_broadcast),
            shard_stats.where(~is_broadcast),
            window,
            sharding.stream_bytes,
        )
    )


def _shards_to_broadcast(shard_stats: DataFrame, sharding: ShardingConfig) -> list[int]:
    max_shards = math.ceil(sharding.broadcast_bytes / sharding.shard_bytes)
    top_shards = shard_stats.orderBy(desc("demand"), "shard").take(max_shards)
    running_totals = accumulate(row["size"] for row in top_shards)
    return [
        row["shard"]
        for row, total in zip(top_shards, running_totals)
        if total <= sharding.broadcast_bytes
    ]


def _build_automaton(reference: pa.Table) -> suffix_automaton.Automaton:
    return suffix_automaton.build(
        iter_batch_rows(reference.select(["doc_id", "passage"]).to_batches())
    )


def _match_spans(
    automaton: suffix_automaton.Automaton,
    passages: Iterable[pa.RecordBatch],
    window: int,
) -> pa.RecordBatch:
    rows = iter_batch_rows(
        batch.select(["doc_id", "start", "passage"]) for batch in passages
    )
    matches = [
        (doc_id, offset + start, offset + end)
        for doc_id, offset, passage in rows
        for start, end in suffix_automaton.find_repeated_spans(
            automaton, doc_id, passage, window
        )
    ]
    return pa.RecordBatch.from_struct_array(pa.array(matches, _SPAN_TYPE))


def _match_broadcast(
    reference: DataFrame, query_passages: DataFrame, window: int
) -> DataFrame:
    """Match passages against broadcast automata.

    The automata are built on the executors and broadcast in pickled form, so that a task
    deserializes only one at a time.
    """

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        automaton = pickle.dumps(_build_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [automaton]})

    automata = reference.groupBy("shard").applyInArrow(
        build_pickled_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = reference.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = automaton = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards):
                if shard != current_shard:
                    current_shard = shard
                    automaton = pickle.loads(broadcast_automata.value[shard])
                yield _match_spans(automaton, [batch.filter(shards == shard)], window)

    return query_passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, _SPAN_SCHEMA
    )


def _match_shuffled(
    reference: DataFrame,
    query_passages: DataFrame,
    shard_stats: DataFrame,
    window: int,
    stream_bytes: int,
) -> DataFrame:
    """Match passages against the shards in `shard_stats`, replicating each by its query volume."""
    n_replicas = ceil(col("demand") / stream_bytes)
    replica_counts = prepare_lookup(
        shard_stats.select("shard", n_replicas.alias("replicas"))
    )

    def group_by_replica(passages: DataFrame, replica: Column) -> GroupedData:
        salted = passages.join(replica_counts, "shard").withColumn("replica", replica)
        return salted.toDF(*salted.columns).groupBy("shard", "replica")

    def match_shard(shard: pa.Table, passages: pa.Table) -> pa.Table:
        return pa.table(
            _match_spans(_build_automaton(shard), passages.to_batches(), window)
        )

    all_replicas = explode(sequence(lit(0), col("replicas") - 1))
    salt = pmod(xxhash64("start", "doc_id"), "replicas")
    return (
        group_by_replica(reference, all_replicas)
        .cogroup(group_by_replica(query_passages, salt))
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )
