"""Compute the rows that one or more incremental loads add to a hub, link or satellite.

Staged rows may span several loads, identified by `load_date`. The result is the same as running
those loads in order, but takes a fixed number of passes over the data.

Hashes are expensive to compute, longer than most business keys and incompressible, so rows are
grouped and shuffled by the hash inputs wherever possible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    nullif,
    rank,
    when,
)

from vaultloom.functions.hashing import (
    NULL_PLACEHOLDER,
    hash_key_text,
    is_missing_key_value,
    packed,
)
from vaultloom.operators.frames import evaluate_once, union_by_name
from vaultloom.operators.keys import (
    first_per_key,
    latest_per_key,
    bloom_prefilter,
    prepare_sized_lookup,
    allow_skew_join,
    anti_join_on_keys,
)
from vaultloom.operators.satellite_replay import get_accepted_rows
from vaultloom.operators.staging import (
    apply_hashes,
    select_staged_columns,
    with_hash_inputs,
)
from vaultloom.plans.model import Hub, Link, Satellite, Stage, VaultModel, VaultTable
from vaultloom.session import materialize
from vaultloom.storage.append_table import Index

StagedFrames = Mapping[str, DataFrame]

# Below this fraction of recurring link keys, prefiltering costs more than it saves in the shuffle.
_PREFILTER_FRACTION = 0.1


def table_delta(
    model: VaultModel,
    table: VaultTable,
    staged: StagedFrames,
    stored: DataFrame,
    load_date_groups: Sequence[Sequence[Column]] = (),
) -> DataFrame:
    """Return the rows to append to a hub, link or satellite of `model`.

    If `staged` spans several loads, satellites need their dates in `load_date_groups`, in
    ascending order (see `satellite_backfill`).
    """
    if isinstance(table, Hub):
        return hub_delta(table, model, staged, stored)
    stage = model.stage(table.stage)
    staged_df = staged[table.stage]
    if isinstance(table, Link):
        return link_delta(table, stage, staged_df, stored)
    if sum(map(len, load_date_groups)) > 1:
        return satellite_backfill(table, stage, staged_df, stored, load_date_groups)
    return satellite_delta(table, stage, staged_df, stored)


def delta_index(table: VaultTable) -> Index | None:
    """Return the index of stored rows that later loads need to compute a delta, if any.

    Hubs have none, since an index would be no smaller than the hub itself.
    """
    if isinstance(table, Satellite):
        columns = [table.parent, table.hashdiff, "load_date"]
        return Index(
            columns,
            lambda df: latest_per_key(
                df.select(columns), table.parent, "load_date"
            ).distinct(),
        )
    if isinstance(table, Link) and table.facts:
        return Index(
            [table.key, "load_date"],
            lambda df: df.groupBy(table.key).agg(F.min("load_date").alias("load_date")),
        )
    return None


def filter_by_staged_keys(
    table: VaultTable, staged: StagedFrames, stored: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Filter `stored` to rows with a staged key, which are the only rows a delta depends on.

    An anti-join can only broadcast the stored side. This semi-join can instead `broadcast` a batch
    that is known to be small, so that a large table is scanned but not shuffled.
    """
    join_key = table.parent if isinstance(table, Satellite) else table.key
    staged_keys = union_by_name(staged[name].select(join_key) for name in table.stages)
    return stored.join(
        (
            F.broadcast(staged_keys)
            if broadcast
            else allow_skew_join(staged_keys.distinct())
        ),
        join_key,
        "semi",
    )


def hub_delta(
    hub: Hub, model: VaultModel, staged: StagedFrames, stored: DataFrame
) -> DataFrame:
    """Return one row per new hub key, taken from the earliest load that contains it."""
    candidates = union_by_name(
        _earliest_load_rows(hub, model.stage(name), staged[name]).withColumn(
            "precedence", lit(i)
        )
        for i, name in enumerate(hub.stages)
    )
    null_key_load = when(isnull(hub.key), col("load_date"))
    new_rows = _exclude_stored_keys(hub, candidates, stored).withColumn(
        "null_key_load", null_key_load
    )
    order_by = ["load_date", "precedence", asc_nulls_last(hub.business_key)]
    return first_per_key(new_rows, [hub.key, "null_key_load"], order_by).select(
        *hub.columns
    )


def link_delta(
    link: Link, stage: Stage, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the distinct rows whose link key is null or does not appear in an earlier load."""
    if link.facts and not link.unique_keys:
        df = _hash_inputs_with_earlier_load(staged, stage, link.key, stored, sift=True)
        return apply_hashes(
            _distinct_rows(link, stage, df.where("earlier_load IS NULL")), [link.key]
        )
    new_rows = _exclude_stored_keys(
        link, _earliest_load_rows(link, stage, staged), stored
    )
    if link.unique_keys:
        # A link key cannot distinguish a null from the null placeholder. Normalizing both to null
        # produces the same row for the key regardless of which arrives first.
        hub_keys = (f"{entity}_pk" for entity in link.entities)
        normalized_keys = {
            name: nullif(name, md5(lit(NULL_PLACEHOLDER))) for name in hub_keys
        }
        order_by = ["load_date", *link.columns]
        return first_per_key(
            new_rows.withColumns(normalized_keys), [link.key], order_by
        )
    # Without facts, a key has only one row per raw value variant, so window partitions stay small.
    load_window = Window.partitionBy(link.key).orderBy("load_date")
    ranked = new_rows.withColumn("load_no", rank().over(load_window))
    return (
        ranked.where((col("load_no") == 1) | isnull(link.key))
        .drop("load_no")
        .distinct()
    )


def with_earlier_load(
    staged: DataFrame, stage: Stage, key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Add `earlier_load`: the first load date of a row's key, or null if it is the row's own load.

    Uses a join rather than a window because keys can be heavily skewed. Only recurring keys are
    joined back, and there are usually few enough of them to broadcast.
    """
    return apply_hashes(
        _hash_inputs_with_earlier_load(staged, stage, key, stored), [key]
    )


def _hash_inputs_with_earlier_load(
    staged: DataFrame,
    stage: Stage,
    key: str,
    stored: DataFrame | None,
    sift: bool = False,
) -> DataFrame:
    """Like `with_earlier_load`, but leave `key` as its hash input (see `with_hash_inputs`).

    If `sift` is set, a Bloom prefilter may drop rows that have an `earlier_load`.
    """
    unhashed = with_hash_inputs(staged, stage, [key])
    first_load = F.min("load_date").alias("first")
    last_load = F.max("load_date").alias("last")
    key_loads = unhashed.groupBy(key).agg(first_load, last_load)
    if stored is None:
        key_loads = key_loads.withColumn("stored", lit(None).cast("timestamp"))
    else:
        stored_keys = stored.groupBy(packed(key).alias("_hash")).agg(
            F.min("load_date").alias("stored")
        )
        key_loads = key_loads.withColumn("_hash", packed(hash_key_text(key))).join(
            stored_keys, "_hash", "left"
        )
    is_recurring = expr("first < last OR stored IS NOT NULL")
    observation = Observation()
    recurring_keys = key_loads.observe(
        observation, avg(is_recurring.cast("int")).alias("share")
    ).where(is_recurring)
    recurring_keys, is_broadcastable = prepare_sized_lookup(
        recurring_keys.selectExpr(
            key, "first AS _first_load", "stored AS _stored_load"
        ),
        text=key,
    )
    if sift and not is_broadcastable and observation.get["share"] > _PREFILTER_FRACTION:
        # Null keys are inserted by every load, so their date is set to null on both sides.
        match_date = when(isnotnull(key), col("load_date")).alias("_date")
        new_keys = (
            key_loads.where("stored IS NULL")
            .withColumnRenamed("first", "load_date")
            .select(key, match_date)
        )
        unhashed = bloom_prefilter(
            unhashed.select("*", match_date), new_keys, new_keys.columns
        )
    earlier_load = expr(
        "coalesce(_stored_load, if(_first_load < load_date, _first_load, NULL))"
    )
    joined = unhashed.join(recurring_keys, key, "left")
    return joined.select(*staged.columns, earlier_load.alias("earlier_load"))


def current_rows(
    satellite: Satellite, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return all stored rows from the latest load of each parent key in `staged`."""
    parent_keys = evaluate_once(staged.select(satellite.parent), [satellite.parent])
    return latest_per_key(stored, satellite.parent, "load_date", among=parent_keys)


def satellite_delta(
    satellite: Satellite, stage: Stage, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the distinct rows of a single load whose hashdiff is not in `current_rows`.

    Hashdiffs are compared across parents, and rows within the load are not compared with each
    other.
    """
    parent_cols = [satellite.parent]
    parent_keys = apply_hashes(
        with_hash_inputs(staged, stage, parent_cols).select(parent_cols).distinct(),
        parent_cols,
    )
    current_df = current_rows(satellite, stored, parent_keys)
    return _distinct_rows(
        satellite, stage, anti_join_on_keys(staged, current_df, [satellite.hashdiff])
    )


def satellite_backfill(
    satellite: Satellite,
    stage: Stage,
    staged: DataFrame,
    stored: DataFrame,
    load_date_groups: Sequence[Sequence[Column]],
) -> DataFrame:
    """Backfill several loads, as if `satellite_delta` ran for each against the rows dated earlier.

    No stored load may fall within the date range of a group. Only the current hashdiffs are carried
    from one group to the next, so the history is read once regardless of the number of groups.
    """
    load_date = col("load_date")
    state_cols = [satellite.parent, satellite.hashdiff, "load_date"]

    def compute_delta(dates: Sequence[Column], current_df: DataFrame) -> DataFrame:
        group_df = (
            staged.where(load_date.between(dates[0], dates[-1]))
            if load_date_groups[1:]
            else staged
        )
        accepted = get_accepted_rows(satellite, stage, group_df, current_df, dates)
        return apply_hashes(
            _distinct_rows(satellite, stage, accepted), [satellite.hashdiff]
        )

    current_df = current_rows(
        satellite,
        stored.where(load_date < load_date_groups[0][0]).select(state_cols),
        staged,
    )
    deltas = []
    for dates, next_dates in pairwise(load_date_groups):
        deltas.append(materialize(compute_delta(dates, current_df)))
        stored_in_range = stored.where(
            (load_date >= dates[0]) & (load_date < next_dates[0])
        )
        combined = union_by_name([current_df, deltas[-1], stored_in_range]).select(
            state_cols
        )
        current_df = materialize(
            latest_per_key(combined, satellite.parent, "load_date").distinct()
        )
    return union_by_name([*deltas, compute_delta(load_date_groups[-1], current_df)])


def _exclude_stored_keys(
    table: Hub | Link, df: DataFrame, stored: DataFrame
) -> DataFrame:
    df = evaluate_once(df, [table.key])
    if table.unique_keys:
        df = df.where(isnotnull(table.key))
    return df.join(stored.select(table.key), table.key, "left_anti")


def _earliest_load_rows(
    table: Hub | Link, stage: Stage, staged: DataFrame
) -> DataFrame:
    """Return one row per distinct combination of raw source values, with its earliest load date.

    A null key never matches a stored key, so values that may produce one keep a row per load.
    """
    maybe_null_key = is_missing_key_value(
        stage.hash_inputs[table.key][0], stage.number_columns
    )
    distinct_values = staged.groupBy(
        *stage.sources_of(table.columns),
        when(maybe_null_key, col("load_date")).alias("_load"),
    ).agg(F.min("load_date").alias("load_date"))
    return select_staged_columns(distinct_values, stage, table.columns)


def _distinct_rows(
    table: Link | Satellite, stage: Stage, staged: DataFrame
) -> DataFrame:
    """Deduplicate rows on the table's columns, deferring hashing until after deduplication.

    The table's own key is left as is, since it was already used to select the rows.
    """
    deferred_cols = [
        name
        for name in table.columns
        if name in stage.hash_inputs and name != table.key
    ]
    return apply_hashes(
        with_hash_inputs(staged, stage, deferred_cols)
        .select(*table.columns)
        .distinct(),
        deferred_cols,
    )
