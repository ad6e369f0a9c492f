"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only DataFrame functions.

A source's budget is first spent on full epochs. The remainder is filled by weighted sampling
without replacement: each document draws an exponential key scaled by its quality weight, and
documents are selected in key order until their cumulative size reaches the budget (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006). Keys are derived from hashes, so the
sample is deterministic.

Texts are scanned once to compute their sizes. Neither a source nor the list of sources is sorted in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vaultloom.llm.id_joins import join_by_id
from vaultloom.operators.keys import prepare_lookup, allow_skew_join
from vaultloom.session import materialize, checkpoint_with_metrics

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixBudget:
    """A budget of `total` times the corpus word count, with at most `max_epochs` of any source."""

    total: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42


def compute_document_sizes(
    docs: DataFrame, quality: DataFrame | None = None
) -> DataFrame:
    """Materialize `doc_id`, `source`, `size` and `quality` for each row of `docs`.

    `size` is the word count of `text`, or 0 for null. `quality` (`doc_id`, `quality`) provides
    sampling weights. A missing weight defaults to 1, and duplicates resolve to the maximum.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    sizes = docs.select("doc_id", "source", word_count.cast("bigint").alias("size"))
    if quality is None:
        return materialize(sizes.withColumn("quality", lit(1.0)))
    weights = quality.groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("quality")
    )
    return materialize(sizes.join(weights, "doc_id", "left").fillna(1.0, "quality"))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), repeating `cycle` over sources in code point order, null last."""
    sources = sizes.select("source").distinct().withColumn("one", lit(1))
    ranked = _with_prefix_sums(sources, [], [col("source").asc_nulls_last()], ["one"])
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", get(weights, col("one_before") % len(cycle)).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, both in words.

    The budget is allocated in proportion to `weights` (`source`, `weight`). Any excess over a
    source's `max_epochs` cap is redistributed to the others. Null is treated as a regular source,
    and a source without a positive weight gets a target of 0.
    """
    weight = greatest(F.max("weight").cast("double"), lit(0.0))
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), weight.alias("weight"))
        .where("source_size IS NOT NULL")
    )
    saturation_order = [
        try_divide("source_size", "weight").asc_nulls_last(),
        col("source"),
    ]
    sources = _with_prefix_sums(
        sources, [], saturation_order, ["source_size", "weight"]
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    # Water-filling: assuming all sources before a cutoff are capped gives the rest a share per unit
    # of weight. Every incorrect cutoff underestimates that share, so the maximum is the true value.
    remaining = budget.total * lit(total_words) - budget.max_epochs * col(
        "source_size_before"
    )
    share = try_divide(remaining, lit(total_weight) - col("weight_before"))
    words_per_weight = sources.where("weight > 0").agg(F.max(share)).first()[0] or 0.0
    target = least(
        words_per_weight * col("weight"), float(budget.max_epochs) * col("source_size")
    )
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add `source_size`, `target`, `copies` and `taken` (words) to `compute_document_sizes` output.

    Each source ends up within half a document of its target. Documents without a positive quality
    are sampled last, ties are broken by id, and empty documents get no copies. Duplicate rows and
    rows with a null id each count as a separate document.
    """
    weighted_key = _exponential_variate(budget.seed) / col("quality")
    key = when(col("quality") > 0, weighted_key).otherwise(float("inf"))
    order_by = [col("key"), col("doc_id"), col("size")]
    cumulative = _with_prefix_sums(
        sizes.withColumn("key", key), ["source"], order_by, ["size"]
    )
    joined = _null_safe_skew_join(
        cumulative, compute_source_targets(sizes, weights, budget), ["source"]
    )

    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("size_before") + col("size") / 2 <= remainder
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("int")).otherwise(0)
    plan = joined.select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replicate each row of `docs` as planned by `plan_mix`, numbering copies from 1 in `epoch`.

    An existing `epoch` column is replaced. Rows with the same id, including null, all get the
    maximum number of copies planned for any of them.

    For a document of weight 1, the copy count follows from its source's cutoff (the last sampled
    key), so it is not shuffled. Only documents whose planned count differs are joined by id.
    """
    key = _exponential_variate(budget.seed)
    source_hash = xxhash64("source").alias("group")
    planned = materialize(plan.select("doc_id", source_hash, "quality", "copies"))
    unweighted = when(col("quality") == 1, struct("copies", key.alias("key")))
    cutoffs = prepare_lookup(
        planned.groupBy("group").agg(F.max(unweighted).alias("last"))
    )
    default_copies = greatest(
        col("last.copies") - (key > col("last.key")).cast("int"), lit(0)
    )
    overrides, metrics = checkpoint_with_metrics(
        planned.join(cutoffs, "group")
        .groupBy("doc_id")
        .agg(
            F.max("copies").alias("copies"),
            F.min(default_copies).alias("low"),
            F.max(default_copies).alias("high"),
        )
        .where("low != copies OR high != copies")
        .select("doc_id", "copies"),
        ids=count("*"),
        without_id=F.max(when(isnull("doc_id"), col("copies"))),
    )
    packed = docs.drop("epoch").select("doc_id", source_hash, struct("*").alias("row"))
    joined = join_by_id(
        packed.join(cutoffs, "group"), overrides, metrics["ids"], "left"
    )
    copies = coalesce(
        "copies", when(isnull("doc_id"), lit(metrics["without_id"])), default_copies
    )
    epochs = when(copies > 0, sequence(lit(1), copies))
    return joined.select("row.*", explode(epochs).alias("epoch"))


def _exponential_variate(seed: int) -> Column:
    """Return a standard exponential variate that depends only on `doc_id` and the seed."""
    id_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _UNIFORM_BITS)
    return -log((id_hash + 0.5) / 2.0**_UNIFORM_BITS)


def _null_safe_skew_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on keys that may be null or skewed. `facts` must have one row per key."""
    facts = facts.withColumn("_key", struct(*keys)).drop(*keys)
    return (
        rows.withColumn("_key", struct(*keys))
        .join(allow_skew_join(facts), "_key")
        .drop("_key")
    )


def _with_prefix_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Add `<value>_before`, the sum of each value over the preceding rows of the same group.

    Rows are range-partitioned, and each partition is offset by the totals of the preceding ones.
    Spark samples the range boundaries randomly, so the partitions are materialized before reuse.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]

    def sum_preceding(
        value: str, partition_by: Sequence[str], sort_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by or [lit(0)]).orderBy(*sort_by)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(value) for value in values)
    )
    offsets = totals.select(
        *keys,
        *(
            sum_preceding(value, group_by, ["_range"]).alias(f"_start_{value}")
            for value in values
        ),
    )
    local_sums = partitioned.withColumns(
        {f"_local_{value}": sum_preceding(value, keys, order_by) for value in values}
    )
    prefix_sums = (
        expr(f"_start_{value} + _local_{value} AS {value}_before") for value in values
    )
    return _null_safe_skew_join(local_sums, offsets, keys).select(
        *rows.columns, *prefix_sums
    )
