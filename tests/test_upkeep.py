"""Tests for catalog tables, refills, compaction, user erasure and vault quality checks."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal, run_duckdb_query
from tests.rows import row_multiset, get_data_file_mtimes, md5_hex, create_raw_df
from vaultloom.jobs.erasure import erase_users
from vaultloom.jobs.vault import LoadStoppedError
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.plans.telecom import PAYMENT_MODEL
from vaultloom.quality.vault_suites import check_vault, build_model_suites
from vaultloom.queries import upkeep
from vaultloom.sources.feeds import PAYMENT
from vaultloom.storage import append_table, folders

HUB = "dds_hub_user"
ACCOUNTS = "dds_hub_account"
PHONES = "dds_sat_user_details"
MODEL = PAYMENT_MODEL.only(HUB, ACCOUNTS, "dds_link_user_account", PHONES)

ERASED_USER_ID = 987_654_321
PAYMENTS = (
    {
        "user_id": ERASED_USER_ID,
        "account": "private",
        "phone": "leaver-phone",
        "pay_date": "2019-05-01",
    },
    {"user_id": ERASED_USER_ID, "account": "household", "pay_date": "2020-05-01"},
    {"user_id": ERASED_USER_ID, "phone": "leaver-phone", "pay_date": "31.05.2020"},
    {"user_id": 2, "account": "household", "pay_date": "2019-06-01"},
    {"user_id": 2, "pay_date": "n/a"},
    {"account": "anonymous", "pay_date": "2020-07-01"},
)


@pytest.fixture
def inputs(spark):
    return {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS)}


@pytest.fixture
def warehouse(spark, root, inputs):
    dwh = Warehouse(spark, root, MODEL)
    for year in 2019, 2020:
        dwh.load_year(inputs, year)
    return dwh


def create_erased_user_df(spark):
    return spark.range(ERASED_USER_ID, ERASED_USER_ID + 1).toDF("user_id")


def assert_only_target_user_erased(warehouse):
    files = get_data_file_mtimes(warehouse.ods.root)
    file_contents = str([pq.ParquetFile(path).read().to_pylist() for path in files])
    for pii_value in (
        str(ERASED_USER_ID),
        md5_hex(str(ERASED_USER_ID)),
        "leaver-phone",
        "private",
    ):
        assert pii_value not in file_contents
    assert row_multiset(warehouse.vault.read(HUB), "user_key") == {"2": 1, None: 1}
    assert row_multiset(warehouse.vault.read(ACCOUNTS), "account_key") == {
        "household": 1,
        "anonymous": 1,
    }
    assert row_multiset(warehouse.ods.read("payment"), "user_id") == {2: 1, None: 1}
    assert row_multiset(warehouse.ods.quarantine("payment").read(), "user_id") == {2: 1}


def test_erasure_covers_superseded_folders_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(folders, "_made_here", set())
    assert warehouse.vault.compact()
    erase_users(warehouse, create_erased_user_df(spark))
    assert_only_target_user_erased(warehouse)
    mtimes_before = get_data_file_mtimes(warehouse.ods.root)
    erase_users(warehouse, create_erased_user_df(spark))
    assert get_data_file_mtimes(warehouse.ods.root) == mtimes_before


def test_erasure_recovers_from_crash_that_leaves_folder_empty(
    spark, warehouse, monkeypatch
):
    def fail_on_link_write(df, path, *args):
        folders.write_folder(df.limit(0) if "link" in path else df, path, *args)
        if "link" in path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(append_table, "write_folder", fail_on_link_write)
        erase_users(warehouse, create_erased_user_df(spark))
    erase_users(warehouse, create_erased_user_df(spark))
    assert_only_target_user_erased(warehouse)
    assert warehouse.vault.read("dds_link_user_account").count() == 2


def test_refill_resumes_after_stop_and_restores_ods_on_rerun(spark, root, inputs):
    years = range(2020, 2021)
    load_time = datetime(2021, 7, 1)
    with pytest.raises(LoadStoppedError):
        Warehouse(spark, root, MODEL, lambda table: table == PHONES).refill(
            inputs, years, load_time
        )
    warehouse = Warehouse(spark, root, MODEL)
    for _ in range(2):
        warehouse.refill(inputs, years, load_time)
        assert row_multiset(warehouse.ods.read("payment"), "year") == {2020: 2}
        for table in HUB, PHONES:
            assert row_multiset(warehouse.vault.read(table), "load_date") == {
                load_time: 2
            }
        warehouse.ods.delete_year("payment", 2020)


def test_vault_checks_detect_duplicated_data_file(warehouse):
    def get_failed_checks():
        report_df = check_vault(
            warehouse.vault, build_model_suites(MODEL.only(ACCOUNTS), {})
        )
        return set(row_multiset(report_df.where("NOT success"), "check_name"))

    assert get_failed_checks() == set()
    files = get_data_file_mtimes(warehouse.vault.tables[ACCOUNTS].path)
    largest_file = max(files, key=lambda path: path.stat().st_size)
    shutil.copy(largest_file, largest_file.with_name("part-copy.parquet"))
    assert get_failed_checks() == {"row_count", "distinct_count"}


def test_catalog_tables_stay_current_after_loads_and_compaction(spark, inputs):
    def get_row_counts():
        reader_session = spark.newSession()
        return [
            reader_session.table(f"current_dwh.{name}").count()
            for name in ("ods_payment", HUB)
        ]

    warehouse = Warehouse.in_schema(spark, "current_dwh", MODEL.only(HUB))
    for year, expected in (2018, [0, 0]), (2019, [2, 2]), (2020, [4, 3]):
        warehouse.load_year(inputs, year)
        assert get_row_counts() == expected
    warehouse.vault.compact()
    assert get_row_counts() == [4, 3]


def test_unrelated_table_with_same_name_is_not_overwritten(spark, root, inputs):
    spark.sql("CREATE SCHEMA taken")
    existing_df = spark.range(3).selectExpr("id", "2019 AS year")
    existing_df.write.saveAsTable("taken.ods_payment", partitionBy="year")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, root, MODEL, schema="taken").load_year(inputs, 2019)
    with pytest.raises(ValueError, match="already exists"):
        Warehouse.in_schema(spark, "taken", MODEL).load_year(inputs, 2019)
    assert row_multiset(spark.table("taken.ods_payment"), "id") == {0: 1, 1: 1, 2: 1}
    assert not Path(root, "ods_payment").exists()


def test_vault_compaction_preserves_rows_and_reduces_file_count(spark, sample_dir):
    report = upkeep.job_vault_compact(spark, sample_dir).toArrow()
    row_counts = report.drop_columns(["files_before", "files_compacted"])
    assert_tables_equal(
        row_counts, run_duckdb_query(sample_dir, upkeep.COMPACTED_ROW_COUNTS_SQL)
    )
    for table_stats in report.to_pylist():
        assert (
            table_stats["files_before"]
            >= table_stats["load_count"]
            >= table_stats["files_compacted"]
            == 1
        )
