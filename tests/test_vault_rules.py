"""Example-based and property-based tests for hub, link and satellite load rules."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.rows import row_multiset, create_df, md5_hex
from vaultloom.jobs.vault import Vault
from vaultloom.operators.satellite_replay import plan_replay_sweeps
from vaultloom.plans.model import Hub, Link, Satellite, Stage, VaultModel
from vaultloom.quality.inventory import load_year
from vaultloom.session import new_scratch_path

SCHEMA = "owner string, item string, day date"
STAGE = Stage(
    name="sales",
    schema=SCHEMA,
    row_date="day",
    record_source="shop",
    entities={"owner": "owner", "item": "item"},
    hashes={
        "pair_pk": ("owner", "item"),
        "own_diff": ("owner", "item"),
        "shared_diff": ("item",),
    },
)
MODEL = VaultModel(
    stages=[STAGE],
    hubs=[Hub("hub", "owner", ["sales"])],
    links=[
        Link("pairs", "sales", "pair_pk", ["owner", "item"]),
        Link("facts", "sales", "pair_pk", ["owner", "item"], facts=["day"]),
    ],
    satellites=[
        Satellite("own", "sales", "owner_pk", "own_diff", ["item", "day"]),
        Satellite("shared", "sales", "owner_pk", "shared_diff", ["item", "day"]),
    ],
)


def create_sales_df(spark, rows):
    """Return `{"sales": df}` from tuples of owner, item, year and an optional day in January."""
    dated_rows = [
        (owner, item, date(year, 1, *(day or [1]))) for owner, item, year, *day in rows
    ]
    return {"sales": create_df(spark, SCHEMA, dated_rows)}


@pytest.fixture(params=["yearly", "backfill"])
def loaded(request, spark, root):
    """Return a function that loads 2013-2015 into a table and reads it with each row's load `year`."""

    def load_table(table, *rows):
        vault = Vault(spark, root, MODEL.only(table))
        years = range(2013, 2016)
        if request.param == "backfill":
            vault.load(create_sales_df(spark, rows), years)
        else:
            for year in years:
                vault.load_year(create_sales_df(spark, rows), year)
        return vault.read(table).withColumn("year", load_year())

    return load_table


def test_hub_deduplicates_keys_but_inserts_blank_key_each_year(loaded):
    owners = ("ann", 2013), (" ANN", 2014), ("", 2013), (None, 2013), (" ", 2015)
    hub_df = loaded("hub", *((owner, "x", year) for owner, year in owners))
    assert row_multiset(hub_df, "owner_pk", "owner_key", "year") == {
        (md5_hex("ANN"), "ann", 2013): 1,
        (None, "", 2013): 1,
        (None, " ", 2015): 1,
    }


def test_link_keeps_distinct_facts_only_from_first_year_of_key(loaded):
    days = (2013, 1), (2013, 1), (2013, 2), (2014, 1)
    link_df = loaded("facts", *(("a", "x", *day) for day in days))
    assert row_multiset(link_df, "day") == {date(2013, 1, 1): 1, date(2013, 1, 2): 1}


def test_satellite_does_not_compare_hashdiffs_within_load(loaded):
    satellite_df = loaded(
        "own", ("a", "x", 2013, 1), ("a", "x", 2013, 2), ("a", "x", 2014)
    )
    assert row_multiset(satellite_df, "year") == {2013: 2}


def test_value_skipped_in_one_year_is_reinserted_in_next(loaded):
    rows = [
        ("a", "x", 2013),
        *(("a", item, year) for item in "xy" for year in (2014, 2015)),
    ]
    assert set(row_multiset(loaded("own", *rows), "item", "year")) == {
        ("x", 2013),
        ("y", 2014),
        ("x", 2015),
    }


def test_shared_hashdiff_suppresses_row_only_while_matching_parent_is_in_load(loaded):
    rows = ("a", "x", 2013), ("a", "x", 2014), ("b", "x", 2014), ("b", "x", 2015)
    inserted_rows = row_multiset(loaded("shared", *rows), "owner_pk", "year")
    assert inserted_rows == {(md5_hex("A"), 2013): 1, (md5_hex("B"), 2015): 1}


def test_parent_with_suppressed_row_keeps_previous_state(loaded):
    rows = (
        ("a", "x", 2013),
        ("b", "y", 2013),
        ("a", "x", 2014),
        ("b", "x", 2014),
        ("b", "y", 2015),
    )
    assert row_multiset(loaded("shared", *rows), "year") == {2013: 2}


def test_rerun_with_new_load_time_can_insert_rows_without_new_data(spark, root):
    vault = Vault(spark, root, MODEL.only("own"))
    sources = create_sales_df(
        spark, [("a", "x", 2013), ("a", "x", 2014), ("a", "y", 2014)]
    )
    vault.load(sources, range(2013, 2015))
    for month in 2, 2, 3:
        vault.load_year(sources, 2014, datetime(2015, month, 1))
    history = sorted(row_multiset(vault.read("own"), "load_date", "item").elements())
    assert [item for _, item in history] == ["x", "y", "x", "y"]


def test_hub_takes_business_key_from_first_listed_source(spark, root):
    returns_stage = replace(STAGE, name="returns", record_source="desk")
    model = VaultModel(
        [STAGE, returns_stage], [Hub("hub", "owner", ["sales", "returns"])]
    )
    sources = create_sales_df(spark, [("ann", "x", 2013)])
    sources["returns"] = create_sales_df(spark, [(" ANN", "x", 2013)])["sales"]
    vault = Vault(spark, root, model)
    vault.load_year(sources, 2013)
    assert row_multiset(vault.read("hub"), "owner_key", "record_source") == {
        ("ann", "shop"): 1
    }


def reference_hash_key(*values):
    parts = [(value or "").strip(" ").upper() for value in values]
    return md5_hex("||".join(part or "^^" for part in parts)) if any(parts) else None


def reference_staged_row(owner, item, year, day):
    return {
        "item": item,
        "day": date(year, 1, day),
        "owner_pk": reference_hash_key(owner),
        "item_pk": reference_hash_key(item),
        "pair_pk": reference_hash_key(owner, item),
        "own_diff": reference_hash_key(owner, item),
        "shared_diff": reference_hash_key(item),
        "load_date": datetime(year + 1, 1, 1),
        "record_source": "shop",
    }


def reference_load(table, rows):
    """Compute the expected rows by loading one year at a time, rescanning all stored rows each time."""
    stored_rows = []
    for year in sorted({row[2] for row in rows}):
        batch = [reference_staged_row(*row) for row in rows if row[2] == year]
        comparison_rows = stored_rows
        if isinstance(table, Satellite):
            latest_load_dates = {
                row["owner_pk"]: row["load_date"] for row in stored_rows
            }
            parent_keys = {row["owner_pk"] for row in batch} - {None}
            current_versions = {
                (parent_key, latest_load_dates.get(parent_key))
                for parent_key in parent_keys
            }
            comparison_rows = [
                row
                for row in stored_rows
                if (row["owner_pk"], row["load_date"]) in current_versions
            ]
        existing_keys = {row[table.key] for row in comparison_rows} - {None}
        stored_rows = stored_rows + [
            row for row in batch if row[table.key] not in existing_keys
        ]
    return stored_rows


SALE_STRATEGY = st.tuples(
    st.sampled_from(["a", " A", "b", "c", "", None]),
    st.sampled_from(["x", "X ", "y", "z", None]),
    st.integers(2010, 2016),
    st.integers(1, 2),
)

# Spans more years than one replay sweep can process, with two owners that repeatedly share a hashdiff.
LONG_HISTORY = [
    (owner, "xyz"[year // step % 3], year, 1)
    for year in range(1960, 2029)
    for owner, step in (("a", 2), ("a", 5), ("b", 3))
]


@given(
    rows=st.lists(SALE_STRATEGY, min_size=25, max_size=45, unique=True),
    split=st.integers(2010, 2015),
)
@example(rows=LONG_HISTORY, split=2002)
@example(rows=LONG_HISTORY, split=1962)
def test_backfill_matches_reference_loader_for_any_split(strained, rows, split):
    vault = Vault(strained, new_scratch_path(strained, "vault"), MODEL)
    vault.load(create_sales_df(strained, rows), range(1960, split))
    vault.load(create_sales_df(strained, rows), range(1960, 2030))
    for name, table in MODEL.tables.items():
        columns = [column for column in table.columns if column != "owner_key"]
        expected = {
            tuple(row[c] for c in columns) for row in reference_load(table, rows)
        }
        assert row_multiset(vault.read(name), *columns) == Counter(expected), name


def test_replay_sweeps_group_sparse_years_and_split_large_years():
    large_years = dict.fromkeys(range(2010, 2030), 10**9)
    sparse_years = dict.fromkeys(range(3000, 3150), 1)
    assert [len(years) for years in plan_replay_sweeps(large_years)] == [15, 5]
    assert [len(years) for years in plan_replay_sweeps(large_years | sparse_years)] == [
        15,
        62,
        62,
        31,
    ]


def test_multi_year_load_writes_single_append(spark, root):
    vault = Vault(spark, root, MODEL.only("hub", "facts"))
    rows = [(str(year), "x", year) for year in range(2000, 2300, 2)]
    vault.load(create_sales_df(spark, rows), range(1, 9999))
    for table in vault.tables.values():
        assert (table.labels(), table.rows_added()) == (["2000-2298"], 150)
