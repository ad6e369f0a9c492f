"""Join documents to a narrow lookup table while avoiding a shuffle of unmatched documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from vaultloom.operators.keys import broadcast_if_small
from vaultloom.session import MAX_BROADCAST_ROWS, SizeThreshold, checkpoint

# Maximum size of the broadcast bitmap of hashed ids. It is effective up to about one id per bit.
MAX_PREFILTER_BYTES = SizeThreshold("spark.vaultloom.maxScreenBytes", 256 << 20)

_BITS_PER_ID = 32
_BITS_PER_BITMAP = 1 << 15


def join_by_id(
    docs: DataFrame, lookup: DataFrame, lookup_size: int, how: str
) -> DataFrame:
    """Join `docs` to `lookup` on `doc_id` (`inner`, `left`, `left_semi` or `left_anti`).

    `lookup` must be materialized and hold `lookup_size` fixed-width entries. A small lookup is
    broadcast. For a larger one, a bitmap of its hashed ids is broadcast as a prefilter, and only
    the documents that pass it are shuffled.
    """
    spark = docs.sparkSession
    num_bits = min(lookup_size * _BITS_PER_ID, 8 * MAX_PREFILTER_BYTES.of(spark))
    if lookup_size <= MAX_BROADCAST_ROWS.of(spark) or lookup_size > num_bits:
        return docs.join(broadcast_if_small(lookup, lookup_size), "doc_id", how)

    def locate_bit(doc_id: Column) -> tuple[Column, Column]:
        id_hash = xxhash64(doc_id.cast("string"))
        bucket = pmod(
            shiftright(id_hash, 32), lit(math.ceil(num_bits / _BITS_PER_BITMAP))
        )
        return bucket, pmod(id_hash, lit(_BITS_PER_BITMAP))

    bucket, bit = locate_bit(lookup["doc_id"])
    bitmaps = lookup.groupBy(bucket.alias("number")).agg(
        bitmap_construct_agg(bit).alias("bitmap")
    )
    prefilter = broadcast(checkpoint(bitmaps))
    bucket, bit = locate_bit(docs["doc_id"])
    byte = conv(
        F.hex(substring(prefilter["bitmap"], (bit / 8).cast("int") + 1, 1)), 16, 10
    )
    may_match = (bucket == prefilter["number"]) & (
        getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
    )

    joined = docs.join(prefilter, may_match, "left_semi").join(lookup, "doc_id", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        docs.join(prefilter, may_match, "left_anti"), allowMissingColumns=True
    )
