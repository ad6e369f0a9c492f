"""Compare skew-resistant operators with naive versions that need each group in one partition."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead

from tests.comparison import run_duckdb_query
from tests.rows import row_multiset, create_df, collect_dicts
from vaultloom.operators import timeline
from vaultloom.operators.components import connected_components
from vaultloom.operators.keys import first_per_key, latest_per_key, anti_join_on_keys
from vaultloom.operators.quantiles import exact_quantiles, value_counts
from vaultloom.queries.dimensions import user_same_as_groups
from vaultloom.queries.sql_parts import norm, with_shared_ctes


@pytest.fixture(params=["spark", "strained"])
def either(request):
    """Parametrize a test over the default and low-limit Spark sessions."""
    return request.getfixturevalue(request.param)


def reference_components(node_sets):
    """Compute connected components by merging overlapping node sets until they are disjoint."""
    components = set()
    for nodes in map(frozenset, node_sets):
        overlapping = {component for component in components if component & nodes}
        components = components - overlapping | {nodes.union(*overlapping)}
    return components


def compute_components(spark, edges):
    labels = row_multiset(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    )
    assert len({node for node, _ in labels}) == labels.total()
    return {
        frozenset(n for n, c in labels if c == component) for _, component in labels
    }


def test_selects_rows_by_key(either):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 2, 3),
        ("b", 1, 4),
        (None, 1, 5),
        (None, 2, 6),
    ]
    df = create_df(either, "key string, time int, id int", rows)
    keys_df = create_df(either, "key string", [("a",), ("a",), ("c",), (None,)])
    assert row_multiset(first_per_key(df, ["key"], ["time", "id"]), "id") == Counter(
        [1, 4, 5]
    )
    assert row_multiset(latest_per_key(df, "key", "time"), "id") == Counter([2, 3, 4])
    assert row_multiset(
        latest_per_key(df, "key", "time", among=keys_df), "id"
    ) == Counter([2, 3])
    assert row_multiset(anti_join_on_keys(df, keys_df, ["key"]), "id") == Counter(
        [4, 5, 6]
    )


@given(
    edges=st.sets(st.tuples(st.integers(-30, 30), st.integers(-30, 30)), min_size=25)
)
def test_connected_components_on_random_graphs(spark, edges):
    assert compute_components(spark, edges) == reference_components(
        e for e in edges if e[0] != e[1]
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = [(n, n + 1) for n in range(2000)] + [(-1, -n) for n in range(2, 2000)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert set(row_multiset(stats_df.drop("component"))) == {
        (0, 2000, 2001),
        (-1999, -1, 1999),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd_dir", "empty_dir"])
def test_user_groups_match_reference_components(request, spark, data_root, tables):
    data_dir = (
        request.getfixturevalue(tables) if "dir" in tables else str(data_root / tables)
    )
    linked_users_sql = with_shared_ctes(f"""
        SELECT list(DISTINCT user_id) AS users
        FROM (SELECT user_id, {norm("account")} AS a, {norm("phone")} AS p FROM payment)
        WHERE user_id IS NOT NULL GROUP BY GROUPING SETS (a, p, user_id)
        HAVING a IS NOT NULL OR p IS NOT NULL OR user_id IS NOT NULL""")
    groups = reference_components(
        run_duckdb_query(data_dir, linked_users_sql)["users"].to_pylist()
    )
    expected = Counter(
        (user, min(group), len(group)) for group in groups for user in group
    )
    assert row_multiset(user_same_as_groups(spark, data_dir)) == expected


def test_exact_quantiles_match_numpy(either):
    rng = Random(1)
    groups = {
        "single": [5.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "one hot value": [7.0] * 500 + [rng.random() * 20 for _ in range(300)],
        "long tail": [rng.lognormvariate(0, 12) for _ in range(2000)],
        "far outliers": [-1e308, 1e308, *(1 + rng.random() * 1e-9 for _ in range(200))],
        None: [float(rng.randrange(-9, 9)) for _ in range(101)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        create_df(either, "name string, x double", rows), ["name"], "x"
    )
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    quantiles_df = exact_quantiles(counts_df, ["name"], "x", probabilities)
    actual = {row.pop("name"): row for row in collect_dicts(quantiles_df)}
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = {
            column: np.quantile(values, quantile)
            for column, quantile in probabilities.items()
        }
        assert actual[name] == pytest.approx(expected, rel=1e-13), name


def test_sliced_timeline_matches_window_functions(strained):
    rng, start = Random(2), datetime(2020, 1, 1)
    times = [
        None,
        *(start + timedelta(minutes=m) for m in rng.sample(range(3000), 300)),
    ]
    keys = ["heavy"] * 30 + ["also heavy"] * 10 + [f"light {n}" for n in range(20)]
    rows = [(rng.choice(keys), time, rng.randrange(-5, 50)) for time in times]
    df = create_df(strained, "key string, at timestamp, x bigint", rows)

    sliced_timeline = timeline.Timeline.of(df, ["key"], ["at"]).with_measures(
        before=timeline.lag_value("x"),
        after=timeline.lead_value("x"),
        so_far=timeline.running_total("x"),
        overall=timeline.key_total("x"),
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.withColumns(
        {
            "before": lag("x").over(window),
            "after": lead("x").over(window),
            "so_far": F.sum("x").over(window),
            "overall": F.sum("x").over(Window.partitionBy("key")),
        }
    )
    assert sliced_timeline.sliced
    assert row_multiset(sliced_timeline.rows, *expected_df.columns) == row_multiset(
        expected_df
    )


def test_rows_with_same_placeholder_timestamp_are_split_across_slices(strained):
    df = strained.range(400).selectExpr(
        "'heavy' AS key", "timestamp_seconds(0) AS at", "id AS x"
    )
    sliced_timeline = timeline.Timeline.of(df, ["key"], ["at", "x"]).with_measures(
        before=timeline.lag_value("x"), so_far=timeline.running_total("x")
    )
    assert max(row_multiset(sliced_timeline.rows, "_slice").values()) <= 100
    expected = {(x, x - 1 if x else None, x * (x + 1) // 2): 1 for x in range(400)}
    assert row_multiset(sliced_timeline.rows, "x", "before", "so_far") == expected
