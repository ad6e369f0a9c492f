"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Each block of documents sorts short hashes of its texts, range-partitions them and sends each
compressed range to its owner. The owner replies with a bitmap of the hashes that another block also
sent. Only documents with a repeated hash are duplicate candidates, and their texts are shuffled and
compared byte by byte (Sanders, Schlag and Müller, "Communication efficient algorithms for
fundamental big data problems", 2013). A block sends each hash only once, so heavily duplicated
texts cannot skew an owner's partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from vaultloom.llm import golomb
from vaultloom.llm.batches import iter_batch_rows, find_run_starts, to_utf8_bytes
from vaultloom.llm.id_joins import join_by_id
from vaultloom.llm.representatives import keep_representatives
from vaultloom.operators.keys import broadcast_if_small, allow_skew_join
from vaultloom.session import materialize, checkpoint_with_metrics

WHITE_SPACE = " \t\n\v\f\r"

_BLOCK = """doc_ids array<bigint>, copies array<bigint>,
    messages array<struct<owner: bigint, position: bigint, code: binary>>"""
_REPLY = "block bigint, position bigint, bitmap binary"


@dataclass(frozen=True)
class Exchange:
    """Tuning parameters for the fingerprint exchange. They affect performance, never the result.

    A unique text becomes a false-positive candidate with probability 2**-`spare_bits`, and each hash
    costs about `spare_bits` + 1.5 + log2(number of blocks) bits. A block holds at most `block_rows`
    hashes, and an owner receives roughly as many.
    """

    spare_bits: int = 10
    block_rows: int = 1_000_000


def find_duplicates(docs: DataFrame, exchange: Exchange = Exchange()) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) whose texts are identical ignoring whitespace.

    Returns one row per input row with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`,
    the digest of the text without whitespace. Each group keeps its longest original text, with ties
    broken by smallest id. Null, empty and blank texts form one group. Repeated rows each count
    towards `group_size` and get the same result. A row with a null id is kept as a singleton group.
    """
    digests = _compute_digests(docs)
    members = _with_duplicate_groups(
        digests, _get_candidate_texts(docs, _find_candidate_ids(digests, exchange))
    )
    has_group = isnotnull("doc_id") & isnotnull("keep_id")
    keep_id = when(has_group, col("keep_id")).otherwise(col("doc_id"))
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        when(has_group, col("group_size")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, exchange: Exchange = Exchange()) -> DataFrame:
    """Deduplicate `docs` to one row per `find_duplicates` group, preserving all columns."""
    duplicates = find_duplicates(docs, exchange).where("group_size > 1")
    return keep_representatives(docs, duplicates, "keep_id")


def _text_without_whitespace() -> Column:
    """Remove whitespace from `text`. Literal replacements are several times faster than a regex."""
    text = col("text")
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return to_utf8_bytes(text)


def _digest(content: Column | str) -> Column:
    return unhex(sha2(content, 256)).alias("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(col("doc_id").cast("bigint"), _digest(_text_without_whitespace()))
    )


def _find_candidate_ids(digests: DataFrame, exchange: Exchange) -> DataFrame:
    """Return the ids of documents whose short hash is not unique."""
    num_docs = max(digests.count(), 1)
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    num_owners = max(math.ceil(num_docs / exchange.block_rows), parallelism)
    range_size = math.ceil((num_docs << exchange.spare_bits) / num_owners)
    hashes = digests.where("doc_id IS NOT NULL").select(
        "doc_id", pmod(xxhash64("digest"), lit(num_owners * range_size)).alias("hash")
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(block, range_size)
            for block in _iter_blocks(batches, exchange.block_rows)
        )

    # Materialise the blocks: a reply bitmap is valid only for the exact block it was built from.
    blocks = materialize(
        hashes.mapInArrow(encode_partition, _BLOCK).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    replies = (
        blocks.select("block", inline("messages"))
        .groupBy("owner")
        .applyInArrow(_build_reply_bitmaps, _REPLY)
    )
    senders = blocks.select(col("block").alias("sender"), "doc_ids", "copies").groupBy(
        "sender"
    )
    return senders.cogroup(replies.groupBy("block")).applyInArrow(
        _select_block_candidates, "doc_id bigint"
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches() if table.num_rows else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _encode_block(block: pa.Table, range_size: int) -> pa.RecordBatch:
    """Encode a block as one row: ids sorted by hash, counts per hash, and a message per owner."""
    block = block.sort_by("hash")
    hashes, hash_counts = np.unique(block["hash"].to_numpy(), return_counts=True)
    owners, offsets = np.divmod(hashes, range_size)
    starts = find_run_starts(owners)
    encoded_ranges = [golomb.encode(part) for part in np.split(offsets, starts[1:])]
    messages = pa.record_batch(
        {"owner": owners[starts], "position": starts, "code": encoded_ranges}
    )
    list_columns = {
        "doc_ids": block["doc_id"].to_numpy(),
        "copies": hash_counts,
        "messages": messages.to_struct_array(),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
    )


def _build_reply_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap of repeated hashes for each of an owner's messages, omitting all-zero ones."""
    decoded = [golomb.decode(encoded.as_py()) for encoded in messages["code"]]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        sender_counts[inverse] > 1,
        np.cumsum([len(offsets) for offsets in decoded])[:-1],
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks])
    replies = messages.select(["block", "position"]).append_column("bitmap", bitmaps)
    return replies.filter([mask.any() for mask in masks])


def _select_block_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Return the ids in a block whose hash repeats within the block or is flagged in a reply."""
    hash_counts = block["copies"][0].values.to_numpy()
    is_candidate = hash_counts > 1
    for position, bitmap in iter_batch_rows(
        replies.select(["position", "bitmap"]).to_batches()
    ):
        is_candidate[
            position + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        ] = True
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values.filter(
                np.repeat(is_candidate, hash_counts)
            )
        }
    )


def _get_candidate_texts(docs: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return each candidate's original `length` and the whitespace-free `content` to compare."""
    candidate_ids, metrics = checkpoint_with_metrics(candidate_ids, ids=count("*"))
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return join_by_id(texts, candidate_ids, metrics["ids"], "left_semi").select(
        "doc_id",
        coalesce(length("text"), lit(0)).alias("length"),
        _text_without_whitespace().alias("content"),
    )


def _with_duplicate_groups(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size` for the candidates by grouping `texts` on exact content.

    Map-side aggregation means each task shuffles a distinct text only once. The digest is the join
    key if it is unique across groups; on a hash collision, the join falls back to the full content.
    """
    by_content = texts.groupBy("content").agg(
        min_by("doc_id", struct(-col("length"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    group_columns = _digest("content"), "keep_id", "group_size"
    groups = materialize(by_content.select(*group_columns))
    num_groups, num_digests = groups.agg(count("*"), count_distinct("digest")).first()
    if num_digests == num_groups:
        return digests.join(broadcast_if_small(groups, num_groups), "digest", "left")
    members = texts.join(allow_skew_join(by_content), "content").select(
        "doc_id", *group_columns
    )
    return digests.join(members.distinct(), ["doc_id", "digest"], "left")
