"""Replay multiple satellite loads in a single batch.

A load rejects a hashdiff that is current for any parent present in that load. A parent's current
hashdiffs are those of the last load that inserted a row for it. Every load therefore depends on
the previous one, and running them sequentially rescans the growing history each time.

This module instead encodes a set of loads as a bitmask, with bit 0 representing the data already
stored, and resolves the dependency on one small row per (parent, hashdiff):

1. Find the loads that insert rows for each parent (`gains`), assuming that parents share no
   hashdiffs.
2. Given those inserts, find the loads that reject each hashdiff (`refused`).
3. If a rejected hashdiff is shared, the inserts may have been overestimated. Recompute them from
   the rejections and repeat step 2 until they converge. A load depends only on earlier ones, so
   each iteration finalizes at least one more load.

The `offered` mask holds the loads that contain a pair. For example, a user pays with phone A in
loads 1, 2 and 3, and with phone B in loads 2 and 3:

    hashdiff   offered   refused
    A          0b1110    0b0100    inserted by load 1, so load 2 rejects it
    B          0b1100    0b1000    inserted by load 2, so load 3 rejects it and reinserts A
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
)

from vaultloom.functions.hashing import hash_key_text, packed
from vaultloom.operators.frames import evaluate_once
from vaultloom.operators.keys import (
    prepare_lookup,
    bloom_prefilter,
    broadcast_if_small,
    prepare_sized_lookup,
)
from vaultloom.operators.staging import with_hash_inputs
from vaultloom.plans.model import Satellite, Stage
from vaultloom.session import checkpoint, checkpoint_with_metrics

# Bitmasks are signed 64-bit integers and must stay positive.
MAX_LOADS = 62

# Bound the distinct masks per parent, regardless of its row count: the largest loads of a sweep
# produce at most 2 ** 16, and each row of the other loads adds at most one more.
MAX_LARGE_LOADS = 15
MAX_OTHER_ROWS = 1 << 16


def plan_replay_sweeps(rows_by_year: Mapping[int, int]) -> list[list[int]]:
    """Group yearly loads into the fewest sweeps, each of which can be replayed as one batch."""
    sweeps: list[list[int]] = []
    for year in sorted(rows_by_year):
        sizes = sorted(rows_by_year[y] for y in [*sweeps[-1], year]) if sweeps else []
        if (
            0 < len(sizes) <= MAX_LOADS
            and sum(sizes[:-MAX_LARGE_LOADS]) <= MAX_OTHER_ROWS
        ):
            sweeps[-1].append(year)
        else:
            sweeps.append([year])
    return sweeps


def get_accepted_rows(
    satellite: Satellite,
    spec: Stage,
    staged_df: DataFrame,
    current_df: DataFrame,
    load_dates: Sequence[Column],
) -> DataFrame:
    """Return the staged rows that would be accepted if their loads ran sequentially.

    The returned hashdiff column holds the unhashed input (see `with_hash_inputs`), since only the
    distinct rows need to be hashed.

    Args:
        current_df: the rows of each stored parent's latest load.
        load_dates: every load date in `staged_df`, in ascending order.
    """
    if len(load_dates) > MAX_LOADS:
        raise ValueError(f"at most {MAX_LOADS} loads can be worked out at once")
    load_index = array_position(array(*load_dates), col("load_date")).cast("int")
    keys = [satellite.parent, satellite.hashdiff]
    pair_cols = ["parent", "hashdiff", "offered"]
    incoming_df = (
        with_hash_inputs(staged_df, spec, keys)
        .select(*keys, _load_bitmask(load_index))
        .toDF(*pair_cols)
    )
    incoming_df = _merge_pairs(incoming_df).select(
        *(packed(hash_key_text(name)).alias(name) for name in pair_cols[:2]),
        "offered",
        col("hashdiff").alias("text"),
    )
    existing_df = current_df.select(
        *map(packed, keys), _load_bitmask(lit(0)), lit(None)
    ).distinct()
    pairs_df = checkpoint(incoming_df.union(existing_df))
    rejections_df = _resolve_rejections(
        checkpoint(_merge_uncontested_pairs(pairs_df)), len(load_dates)
    )
    rejected_pairs_df = pairs_df.where(isnotnull("text")).join(
        rejections_df, "hashdiff"
    )
    masks_df = (
        rejected_pairs_df.select("text", "refused")
        .distinct()
        .toDF(satellite.hashdiff, "_refused")
    )
    masks_df, is_small = prepare_sized_lookup(masks_df, text=satellite.hashdiff)
    candidates_df = with_hash_inputs(staged_df, spec, [satellite.hashdiff])
    if not is_small:
        accepted_df = _accepted_hash_inputs(pairs_df, rejections_df, load_dates).toDF(
            satellite.hashdiff, "load_date"
        )
        candidates_df = bloom_prefilter(candidates_df, accepted_df, accepted_df.columns)
    return (
        candidates_df.join(masks_df, satellite.hashdiff, "left")
        .where(~_has_load_bit(coalesce("_refused", lit(0)), load_index))
        .select(*staged_df.columns)
    )


def _accepted_hash_inputs(
    pairs_df: DataFrame, rejections_df: DataFrame, load_dates: Sequence[Column]
) -> DataFrame:
    """Return each hashdiff's input text with the date of every load that accepts it."""
    accepted_mask = expr("offered & ~coalesce(refused, 0)")
    accepted_dates = F.filter(
        array(*load_dates), lambda _, index: _has_load_bit(accepted_mask, index + 1)
    )
    return pairs_df.join(rejections_df, "hashdiff", "left").select(
        "text", explode(accepted_dates)
    )


def _merge_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("parent", "hashdiff").agg(
        bit_or("offered").alias("offered")
    )


def _merge_uncontested_pairs(pairs_df: DataFrame) -> DataFrame:
    """Merge hashdiffs that occur in only one load with null ones, as neither is ever rejected."""
    load_counts_df = pairs_df.groupBy("hashdiff").agg(
        bit_count(bit_or("offered")).alias("loads")
    )
    joined_df = pairs_df.join(
        prepare_lookup(load_counts_df.where("loads > 1")), "hashdiff", "left"
    )
    return _merge_pairs(
        joined_df.withColumn("hashdiff", expr("if(loads > 1, hashdiff, NULL)"))
    )


def _resolve_rejections(pairs_df: DataFrame, last_load_index: int) -> DataFrame:
    """Run steps 1 to 3 of the module docstring and return the rejections, broadcast if small."""
    parents_df = prepare_lookup(_initial_insert_masks(pairs_df, last_load_index))
    while True:
        rejections_df, any_shared = _prepare_lookup_with_flag(
            _compute_rejections(pairs_df, parents_df, last_load_index), "shared"
        )
        if not any_shared:
            return rejections_df
        parents_df, any_revised = _prepare_lookup_with_flag(
            _update_insert_masks(pairs_df, parents_df, rejections_df), "revised"
        )
        if not any_revised:
            return rejections_df


def _prepare_lookup_with_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, bool]:
    """Return `df` as a lookup table without `flag_col`, and whether any row had the flag set."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, rows=count("*"), flagged=count_if(flag_col)
    )
    return (
        broadcast_if_small(checkpointed_df.drop(flag_col), metrics["rows"]),
        metrics["flagged"] > 0,
    )


def _load_bitmask(load_index: Column) -> Column:
    return call_function("shiftleft", expr("1L"), load_index)


def _has_load_bit(mask: Column, load_index: Column) -> Column:
    return getbit(mask, load_index) == 1


def _all_load_indices(last_load_index: int) -> Column:
    return sequence(lit(0), lit(last_load_index))


def _initial_insert_masks(pairs_df: DataFrame, last_load_index: int) -> DataFrame:
    """Return, per parent, the loads that contain it (`present`) and insert rows for it (`gains`).

    Hashdiffs that occur in the same loads are accepted or rejected together, so one mask
    represents them all. A null hashdiff is never rejected.
    """
    parents_df = pairs_df.groupBy("parent").agg(
        bit_or("offered").alias("present"),
        bit_or(when(isnull("hashdiff"), col("offered"))).alias("unhashed"),
        collect_set(when(isnotnull("hashdiff"), col("offered"))).alias("masks"),
    )

    def build_state(current_masks: Column, insert_mask: Column) -> Column:
        return struct(current_masks.alias("current"), insert_mask.alias("gains"))

    def apply_load(state: Column, load_index: Column) -> Column:
        new_masks = array_except(
            F.filter("masks", lambda mask: _has_load_bit(mask, load_index)),
            state["current"],
        )
        next_state = build_state(
            new_masks, state["gains"].bitwiseOR(_load_bitmask(load_index))
        )
        return when(
            (size(new_masks) > 0) | _has_load_bit(col("unhashed"), load_index),
            next_state,
        ).otherwise(state)

    initial_state = build_state(array().cast("array<bigint>"), expr("0L"))
    insert_mask = aggregate(
        _all_load_indices(last_load_index), initial_state, apply_load
    )["gains"]
    return parents_df.select("parent", "present", insert_mask.alias("gains"))


def _update_insert_masks(
    pairs_df: DataFrame, parents_df: DataFrame, rejections_df: DataFrame
) -> DataFrame:
    """Recompute each parent's insert mask from the rejections, flagging changes as `revised`."""
    insert_mask = expr("bit_or(offered & ~coalesce(refused, 0))")
    return (
        pairs_df.join(rejections_df, "hashdiff", "left")
        .join(parents_df.withColumnRenamed("gains", "assumed"), "parent")
        .groupBy("parent", "present", "assumed")
        .agg(
            insert_mask.alias("gains"), (insert_mask != col("assumed")).alias("revised")
        )
        .drop("assumed")
    )


def _blocked_loads_mask(load_index: int) -> Column:
    """Return the mask of loads that would reject a pair's hashdiff if the given load inserted it.

    These are the later loads that contain its parent, up to and including the parent's next
    insert. `x ^ (x - 1)` sets all bits up to the lowest set bit of `x`, or all bits if `x` is 0.
    """
    later_loads = -(2 << load_index)
    later_inserts = f"(gains & {later_loads})"
    until_next_insert = f"({later_inserts} ^ ({later_inserts} - 1))"
    return expr(
        f"if(getbit(offered, {load_index}) = 1, present & {later_loads} & {until_next_insert}, 0)"
    )


def _compute_rejections(
    pairs_df: DataFrame, parents_df: DataFrame, last_load_index: int
) -> DataFrame:
    """Return the hashdiffs that any load rejects, with their rejection mask (`refused`).

    The `shared` column flags hashdiffs that belong to multiple parents.
    """
    blocked_masks = (
        bit_or(_blocked_loads_mask(load_index)) for load_index in range(last_load_index)
    )
    hashdiffs_df = (
        pairs_df.where(isnotnull("hashdiff"))
        .join(parents_df, "parent", "left")
        .groupBy("hashdiff")
        .agg(
            bit_or("offered").alias("offered"),
            array(*blocked_masks).alias("guarded"),
            (count("parent") > 1).alias("shared"),
        )
    )

    def apply_load(rejected_mask: Column, load_index: Column) -> Column:
        blocked_mask = coalesce(get("guarded", load_index), lit(0))
        return when(_has_load_bit(rejected_mask, load_index), rejected_mask).otherwise(
            rejected_mask.bitwiseOR(blocked_mask)
        )

    rejected_mask = aggregate(
        _all_load_indices(last_load_index), expr("0L"), apply_load
    )
    rejected_mask = rejected_mask.bitwiseAND(col("offered"))
    rejections_df = hashdiffs_df.select(
        "hashdiff", rejected_mask.alias("refused"), "shared"
    )
    return evaluate_once(rejections_df, ["refused"]).where("refused != 0")
