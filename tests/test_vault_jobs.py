"""Tests for vault load jobs: model validation, stop and resume, stage views and audits."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import (
    row_multiset,
    get_data_file_mtimes,
    create_df,
    create_raw_df,
    collect_dicts,
)
from vaultloom.jobs.loads import BackdatedLoadError, Load, UnloadedRowsError
from vaultloom.jobs.ods import build_ods_inputs
from vaultloom.jobs.vault import LoadStoppedError, Vault
from vaultloom.jobs.warehouse import Warehouse, open_payment_vault
from vaultloom.operators.staging import drop_view, publish_view
from vaultloom.plans.model import Hub, Link, ModelError
from vaultloom.plans.orders import ORDER_MODEL, ORDER_STAGE, ORDERS
from vaultloom.plans.telecom import PAYMENT_MODEL
from vaultloom.quality.vault_audits import link_integrity, satellite_integrity
from vaultloom.sources.feeds import PAYMENT

HUB = "dds_hub_user"
LINK = "dds_link_user_account"
SATELLITE = "dds_sat_user_details"
SMALL_MODEL = PAYMENT_MODEL.only(HUB, "dds_hub_account", LINK, SATELLITE)

PAYMENTS = (
    {"user_id": 1, "account": "A", "phone": "old", "pay_date": "2019-05-01"},
    {"user_id": 1, "account": "A", "phone": "old", "pay_date": "2020-05-01"},
    {"user_id": 1, "account": "B", "phone": "new", "pay_date": "2020-06-01"},
    {"pay_date": "2020-07-01"},
)


@pytest.fixture
def inputs(spark):
    return {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS)}


def snapshot_vault(vault):
    return {name: row_multiset(vault.read(name)) for name in vault.tables}


def test_stopped_run_resumes_from_persisted_state(spark, tmp_path, inputs):
    def run_load(folder, should_stop=None):
        vault = Vault(spark, f"{tmp_path}/{folder}", SMALL_MODEL, should_stop)
        vault.load(build_ods_inputs(inputs), range(2019, 2021))
        return vault

    with pytest.raises(LoadStoppedError):
        run_load("stopped", should_stop=lambda table: table == LINK)
    mtimes_at_stop = get_data_file_mtimes(f"{tmp_path}/stopped")
    assert {path.parts[-3] for path in mtimes_at_stop} == {HUB, "dds_hub_account"}

    assert snapshot_vault(run_load("stopped")) == snapshot_vault(
        run_load("uninterrupted")
    )
    mtimes_after_resume = get_data_file_mtimes(f"{tmp_path}/stopped")
    assert mtimes_at_stop.items() <= mtimes_after_resume.items()
    run_load("stopped")
    assert get_data_file_mtimes(f"{tmp_path}/stopped") == mtimes_after_resume


def test_rows_arriving_before_restart_do_not_orphan_links(spark, root, inputs):
    with pytest.raises(LoadStoppedError):
        Warehouse(spark, root, SMALL_MODEL, lambda table: table == LINK).load_year(
            inputs, 2020
        )
    new_payment = {"user_id": 2, "account": "C", "pay_date": "2020-08-01"}
    updated_inputs = {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS, new_payment)}
    warehouse = Warehouse(spark, root, SMALL_MODEL)
    warehouse.load_year(updated_inputs, 2020)
    assert row_multiset(
        link_integrity(warehouse.vault), "link_rows", "orphan_refs"
    ) == {(3, 0): 2}

    warehouse.load_year(updated_inputs, 2020, load_time=datetime(2021, 2, 1))
    assert "2" in row_multiset(warehouse.vault.read(HUB), "user_key")


def test_table_added_to_model_is_backfilled(spark, tmp_path, inputs):
    Warehouse(spark, f"{tmp_path}/grown", SMALL_MODEL.only(HUB)).load_year(inputs, 2019)
    extended = Warehouse(spark, f"{tmp_path}/grown", SMALL_MODEL)
    fresh = Warehouse(spark, f"{tmp_path}/fresh", SMALL_MODEL)
    for warehouse in extended, fresh:
        warehouse.load(inputs, range(2019, 2021))
    assert snapshot_vault(extended.vault) == snapshot_vault(fresh.vault)


def test_open_ended_backfill_allows_loading_later_years(spark, root, inputs):
    warehouse = Warehouse(spark, root, SMALL_MODEL.only(HUB))
    warehouse.load(inputs)
    updated_df = create_raw_df(
        spark, PAYMENT, *PAYMENTS, {"user_id": 2, "pay_date": "2021-01-01"}
    )
    warehouse.load({"payment": updated_df})
    assert row_multiset(warehouse.vault.read(HUB), "user_key") == {
        "1": 1,
        "2": 1,
        None: 1,
    }


@pytest.mark.parametrize(
    "years, strays",
    [
        (range(2010, 2025), []),
        (range(2010, 2026), []),
        (range(2010, 10_000), ["2091-01-01"]),
    ],
)
def test_backfill_does_not_mark_empty_years_complete(spark, root, years, strays):
    warehouse = Warehouse(spark, root, SMALL_MODEL.only(HUB))
    rows = [{"user_id": 1, "pay_date": day} for day in ["2020-05-01", *strays]]
    warehouse.load({"payment": create_raw_df(spark, PAYMENT, *rows)}, years)
    updated_inputs = {
        "payment": create_raw_df(
            spark, PAYMENT, *rows, {"user_id": 2, "pay_date": "2022-05-01"}
        )
    }
    warehouse.load_year(updated_inputs, 2022)
    assert row_multiset(warehouse.ods.read("payment", [2022]), "user_id") == {2: 1}
    assert row_multiset(warehouse.vault.read(HUB), "user_key") == {"1": 1, "2": 1}
    mtimes_before = get_data_file_mtimes(root)
    warehouse.load_year(updated_inputs, 2022)
    assert get_data_file_mtimes(root) == mtimes_before


def test_year_before_future_outlier_is_compared_with_prior_history_only(spark, root):
    def load_phones(phones):
        rows = (
            {"user_id": 1, "phone": phones[y], "pay_date": f"{y}-05-01"} for y in phones
        )
        vault.load(
            build_ods_inputs({"payment": create_raw_df(spark, PAYMENT, *rows)}),
            range(2010, 10_000),
        )

    vault = Vault(spark, root, SMALL_MODEL.only(SATELLITE))
    initial_phones = {2020: "old", 2091: "new"}
    load_phones(initial_phones)
    vault.compact()
    load_phones(initial_phones | {2021: "old"})
    load_phones(initial_phones | {2021: "old", 2022: "new", 2023: "odd", 2092: "new"})
    history = sorted(row_multiset(vault.read(SATELLITE), "effective_from", "phone"))
    assert [(day.year, phone) for day, phone in history] == [
        (2020, "old"),
        (2022, "new"),
        (2023, "odd"),
        (2091, "new"),
    ]


def test_late_rows_for_completed_year_raise_until_refilled(spark, root, inputs):
    warehouse = Warehouse(spark, root, SMALL_MODEL.only(HUB))
    warehouse.load(inputs)
    new_rows = {"user_id": 2, "pay_date": "2020-12-31"}, {
        "user_id": 3,
        "pay_date": "2021-01-01",
    }
    updated_inputs = {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS, *new_rows)}
    with pytest.raises(UnloadedRowsError, match=r"2020 \(\+1\)"):
        warehouse.load(updated_inputs)
    assert set(row_multiset(warehouse.vault.read(HUB), "user_key")) == {"1", "3", None}
    warehouse.refill(updated_inputs, range(2020, 2021), datetime(2022, 2, 1))
    warehouse.load(updated_inputs)
    assert "2" in row_multiset(warehouse.vault.read(HUB), "user_key")


def test_backdated_year_is_allowed_only_if_previously_run_in_order(spark, root, inputs):
    vault = Vault(spark, root, SMALL_MODEL.only(HUB))
    for year in 2018, 2020:
        vault.load_year(build_ods_inputs(inputs), year)
    for _ in range(2):
        with pytest.raises(BackdatedLoadError, match="2019"):
            vault.load_year(build_ods_inputs(inputs), 2019)
    late_df = create_raw_df(spark, PAYMENT, {"user_id": 2, "pay_date": "2018-01-01"})
    vault.load_year(build_ods_inputs({"payment": late_df}), 2018)
    assert ("2", datetime(2019, 1, 1)) in row_multiset(
        vault.read(HUB), "user_key", "load_date"
    )


def test_register_views_makes_tables_queryable_by_name(spark, root, inputs):
    Warehouse(spark, root, SMALL_MODEL.only(HUB)).load_year(inputs, 2020)
    reader_session = spark.newSession()
    Warehouse(reader_session, root).register_views()
    query = "SELECT account FROM ods_payment JOIN dds_hub_user ON user_key = user_id"
    assert row_multiset(reader_session.sql(query)) == {"A": 1, "B": 1}


def test_preview_matches_rows_added_by_load(spark, root, inputs):
    vault = Vault(spark, root, SMALL_MODEL)
    sources = build_ods_inputs(inputs)
    vault.load_year(sources, 2019)
    rows_before = snapshot_vault(vault)
    mtimes_before = get_data_file_mtimes(root)
    planned_rows = {
        name: row_multiset(df) for name, df in vault.preview(sources, 2020).items()
    }
    assert get_data_file_mtimes(root) == mtimes_before
    vault.load_year(sources, 2020)
    assert snapshot_vault(vault) == {
        name: rows_before[name] + planned_rows[name] for name in rows_before
    }
    assert vault.preview(sources, 2020) == {}


def test_stage_views_exist_only_during_run(spark, root, inputs):
    view_counts = []

    def count_view_and_stop(_):
        view_counts.append(spark.table("ods_v_payment_2020").count())
        return True

    with pytest.raises(LoadStoppedError):
        Vault(spark, root, SMALL_MODEL.only(HUB), count_view_and_stop).load_year(
            build_ods_inputs(inputs), 2020
        )
    assert view_counts == [3]
    assert not spark.catalog.tableExists("ods_v_payment_2020")


def test_publish_view_replaces_existing_view_and_drop_is_idempotent(spark):
    for size in 1, 2:
        assert publish_view(spark.range(size), "feed", [2020]).count() == size
    assert [drop_view(spark, "feed", [2020]) for _ in range(2)] == [True, False]


def test_payment_vault_and_warehouse_use_disjoint_paths(spark, root):
    paths = {table.path for table in Warehouse(spark, root).vault.tables.values()}
    assert paths.isdisjoint(
        table.path for table in open_payment_vault(spark, root).tables.values()
    )


def test_integrity_audits_detect_missing_hub_row(spark, root, inputs):
    model_without_user_hub = SMALL_MODEL.only("dds_hub_account", LINK, SATELLITE)
    Vault(spark, root, model_without_user_hub).load_year(build_ods_inputs(inputs), 2020)
    vault = Vault(spark, root, SMALL_MODEL)
    assert row_multiset(
        link_integrity(vault), "hub_name", "null_refs", "orphan_refs", "success"
    ) == {
        ("user", 1, 2, False): 1,
        ("account", 1, 0, True): 1,
    }
    [report] = collect_dicts(satellite_integrity(vault))
    assert (report["null_refs"], report["orphan_refs"], report["success"]) == (
        1,
        2,
        False,
    )


@pytest.mark.parametrize(
    "change, problem",
    [
        (
            {"stages": [replace(ORDER_STAGE, row_date="shipped")]},
            "missing columns: shipped",
        ),
        ({"hubs": [Hub("hub_clerk", "clerk", ["orders"])]}, "clerk_key, clerk_pk"),
        (
            {"hubs": [Hub("hub_customer", "customer", ["returns"])]},
            "unknown stages: returns",
        ),
        (
            {"stages": [replace(ORDER_STAGE, hashes={"o_custkey": ["o_custkey"]})]},
            "overwrite",
        ),
        (
            {"links": [Link("link_day", "orders", "o_orderdate", [])]},
            "no hashes: o_orderdate",
        ),
        ({"hubs": ORDER_MODEL.hubs * 2}, "declared twice"),
    ],
)
def test_invalid_model_is_rejected(spark, root, change, problem):
    with pytest.raises(ModelError, match=problem):
        Vault(spark, root, replace(ORDER_MODEL, **change))


def test_source_missing_declared_column_is_rejected_before_writing(spark, root):
    orders_df = create_df(spark, ORDERS.schema, []).drop("o_orderstatus")
    with pytest.raises(ModelError, match="lacks columns: o_orderstatus"):
        Vault(spark, root, ORDER_MODEL).load_year({"orders": orders_df}, 1995)
    assert not Path(root).exists()


def test_load_round_trips_through_label():
    loads = [
        Load.of(range(2010, 2020)),
        Load.of(range(2020, 2021), datetime(2021, 7, 1, 8, 30)),
    ]
    assert (
        Load.from_labels([*(load.label for load in loads), "batch-0000000001"]) == loads
    )


def test_load_with_explicit_scheduled_time_equals_scheduled_load():
    assert Load.of(range(2020, 2021), datetime(2021, 1, 1)) == Load.of(
        range(2020, 2021)
    )


def test_remainder_excludes_completed_years():
    completed_loads = [Load.of(range(2010, 2015))]
    assert Load.of(range(2010, 2020)).remainder(completed_loads) == Load.of(
        range(2015, 2020)
    )
    assert Load.of(range(2012, 2014)).remainder(completed_loads) is None


def test_remainder_rejects_backdated_load():
    completed_loads = [Load.of(range(2015, 2016))]
    with pytest.raises(BackdatedLoadError):
        Load.of(range(2014, 2015)).remainder(completed_loads)
    assert Load.of(range(2014, 2015), datetime(2016, 2, 1)).remainder(completed_loads)


def test_far_future_row_does_not_block_timestamped_loads():
    timestamped_load = Load.of(range(2020, 2021), datetime(2022, 7, 1))
    assert (
        timestamped_load.remainder([Load.of(range(2010, 10_000))]) == timestamped_load
    )
