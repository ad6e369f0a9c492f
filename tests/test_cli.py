"""Tests for the CLI, run against the test SparkSession."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.rows import row_multiset
from vaultloom import cli
from vaultloom.jobs.lake import USER_TRAFFIC_MART, Lake
from vaultloom.jobs.launches import LaunchExport
from vaultloom.jobs.master_data import UserMaster
from vaultloom.jobs.ods import Ods
from vaultloom.jobs.warehouse import Warehouse, open_payment_vault
from vaultloom.marts.reports import REPORTS, WarehouseSnapshot
from vaultloom.queries.catalog import QUERIES
from vaultloom.session import map_concurrently
from vaultloom.sources.feeds import read_inputs
from vaultloom.streaming.payments import PaymentQualityStream
from vaultloom.streaming.replay import copy_to_landing


@pytest.fixture
def run(spark, sample_dir, root):
    def run_command(command, source=sample_dir):
        input_args = ["--input", source] if source else []
        return cli.main([*command.split(), *input_args, "--output", root], spark)

    return run_command


@pytest.mark.parametrize(
    "text, years",
    [
        ("2020", range(2020, 2021)),
        ("2012-2019", range(2012, 2020)),
        ("2012-", range(2012, 10_000)),
    ],
)
def test_parse_years_accepts_single_year_range_or_open_range(text, years):
    assert cli.parse_years(text) == years


def test_invalid_arguments_exit_with_usage_message(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("lake --years 2020-2019")
    assert "--years" in capsys.readouterr().err


def test_list_does_not_require_spark_session(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_lake(spark, run, root):
    run("lake --years 2019-2020")
    assert set(row_multiset(Lake(spark, root).read(USER_TRAFFIC_MART), "year")) == {
        2019,
        2020,
    }


def test_warehouse_and_audit(spark, run, root):
    assert run("warehouse --years 2020") == 0
    assert run("audit --fail-on checks") == 1
    success_flags = {
        report_path.name: set(
            row_multiset(spark.read.parquet(str(report_path)), "success")
        )
        for report_path in Path(root, "reports").iterdir()
    }
    assert success_flags["checks"] == success_flags["reconciliation"] == {True, False}
    assert success_flags["links"] == success_flags["satellites"] == {True}
    assert True in success_flags["vault-checks"]


def test_maintenance_commands_on_catalog_warehouse(spark, sample_dir, root):
    def run(command):
        assert cli.main([*command.split(), "--schema", "kept"], spark) == 0

    def count_payments_by_user():
        return row_multiset(spark.newSession().table("kept.ods_payment"), "user_id")

    read_inputs(spark, sample_dir)["payment"].write.saveAsTable("raw_payments")
    input_args = f"--input {sample_dir} --table payment=raw_payments"
    run(f"warehouse --years 2019 {input_args}")
    initial_counts = count_payments_by_user()
    run("delete-year --feed payment --year 2019")
    assert initial_counts and not count_payments_by_user()
    run(f"refill --years 2019 {input_args}")
    assert count_payments_by_user() == initial_counts

    run(f"report receivables --as-of 2019-01-31 --to {root}/january")
    assert set(row_multiset(spark.read.parquet(f"{root}/january"), "days_31_90")) == {0}
    year_end = WarehouseSnapshot(Warehouse.in_schema(spark, "kept"), date(2019, 12, 31))
    assert not any(
        map_concurrently(
            spark,
            lambda build_report: build_report(year_end).isEmpty(),
            REPORTS.values(),
        )
    )
    assert REPORTS["current-users"](
        WarehouseSnapshot(year_end.warehouse, date(2019, 12, 30))
    ).isEmpty()

    user_id = next(filter(None, initial_counts))
    spark.range(user_id, user_id + 1).toDF("user_id").write.parquet(f"{root}/leavers")
    run("compact")
    run(f"erase --users {root}/leavers")
    assert set(count_payments_by_user()) == set(initial_counts) - {user_id}
    assert str(user_id) not in row_multiset(
        spark.table("kept.dds_hub_user"), "user_key"
    )


def test_late_years_and_delete_year(spark, run, root):
    run("late-years --since 2020-06-01")
    assert not Ods(spark, root).read("traffic", [2020]).isEmpty()
    run("delete-year --feed traffic --year 2020", source=None)
    assert Ods(spark, root).read("traffic", [2020]).isEmpty()


def test_payment_vault_with_load_time(spark, run, root):
    run("payment-vault --years 2020 --load-time 2021-03-01T12:00")
    [load_date] = row_multiset(
        open_payment_vault(spark, root).read("dds_sat_pay_details"), "load_date"
    )
    assert load_date.isoformat() == "2021-03-01T12:00:00"


def test_merge_master(spark, run, root, sample_dir):
    run("merge-master")
    assert row_multiset(UserMaster(spark, root).read()) == row_multiset(
        QUERIES["mdm_upsert"].run(spark, sample_dir)
    )


def test_launch_export(spark, run, root):
    run("launch-export --rockets falcon9 --years 2020")
    assert set(row_multiset(LaunchExport(spark, root).read(), "year", "rocket")) == {
        (2020, "falcon9")
    }


def test_stream(spark, run, root, sample_dir):
    inputs = read_inputs(spark, sample_dir, ["payment"])
    copy_to_landing(inputs, f"{root}-landing")
    run("stream payment-quality --batch-bytes 1000000", source=f"{root}-landing")
    counts = row_multiset(PaymentQualityStream(spark, root).read(), "row_count")
    assert sum(counts.elements()) == inputs["payment"].count()


def test_query(spark, run, root):
    run("query mart_top_users")
    assert spark.read.parquet(root).where("place = 1").count() > 0
