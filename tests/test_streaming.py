"""Tests for streaming jobs under crashes and out-of-order delivery."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_position, lit, unix_micros

from tests.comparison import assert_tables_equal, run_duckdb_query
from tests.rows import row_multiset, to_epoch_millis, create_raw_df
from vaultloom.plans.telecom import PAYMENT_MODEL
from vaultloom.queries import streams
from vaultloom.queries.sql_parts import with_shared_ctes
from vaultloom.queries.vault_tables import WAREHOUSE_TABLES
from vaultloom.session import ROCKSDB_STATE_SETTINGS
from vaultloom.sources.feeds import FEEDS, PAYMENT, TRAFFIC, read_inputs
from vaultloom.streaming import payments, traffic
from vaultloom.streaming.replay import copy_to_landing, replay
from vaultloom.streaming.vault import USER_ACCOUNT_MODEL, VaultStream

JOBS = {
    traffic.LakeTrafficStream: streams.STREAM_LAKE_TRAFFIC_SQL,
    traffic.UserTrafficStream: streams.STREAM_MART_USER_TRAFFIC_SQL,
    traffic.CurrentAddressStream: streams.STREAM_DEVICE_CURRENT_SQL,
    traffic.DeviceDailyStream: streams.STREAM_DEVICE_DAILY_SQL,
    payments.PaymentDedupStream: streams.STREAM_PAYMENT_DEDUP_SQL,
    payments.PaymentQualityStream: streams.STREAM_QUALITY_MONITOR_SQL,
    payments.BillMatchStream: streams.STREAM_BILL_PAYMENT_MATCH_SQL,
}


def delete_checkpoint_commit(root, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
    commit_dirs = list(Path(root).glob("_progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        (commit_dir / str(batch_id)).unlink()
        (commit_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job_type", JOBS)
def test_out_of_order_delivery_and_batch_replay_do_not_affect_result(
    spark, odd_dir, root, job_type
):
    inputs = read_inputs(spark, odd_dir, job_type.feeds)
    landing_dir = f"{root}-landing"
    copy_to_landing(inputs, landing_dir, since=datetime(2019, 6, 1))
    job_type(spark, root).catch_up(landing_dir)
    delete_checkpoint_commit(root, 0)
    copy_to_landing(inputs, landing_dir, until=datetime(2019, 6, 1))
    job = job_type(spark, root)
    job.catch_up(landing_dir)
    assert_tables_equal(job.read().toArrow(), run_duckdb_query(odd_dir, JOBS[job_type]))


def test_rocksdb_state_store_produces_same_result(spark, odd_dir):
    session = spark.newSession()
    for name, value in ROCKSDB_STATE_SETTINGS.items():
        session.conf.set(name, value)
    expected = run_duckdb_query(odd_dir, streams.STREAM_DEVICE_CURRENT_SQL)
    assert_tables_equal(
        streams.stream_device_current(session, odd_dir).toArrow(), expected
    )


def test_each_micro_batch_is_one_load_of_all_vault_tables(spark, odd_dir, root):
    job = VaultStream(spark, root)
    replay(job, read_inputs(spark, odd_dir), f"{root}-landing", streams.PAUSES)

    hub_df = job.vault.read("dds_hub_user")
    load_times = sorted(row_multiset(hub_df.select(unix_micros("load_date"))))
    assert len(load_times) == len(streams.PAUSES) + 1
    batch_number = array_position(lit(load_times), unix_micros("load_date")).cast("int")
    batched_ctes = {f"batched_{name}": f"""
            SELECT * REPLACE (
                1 + {" + ".join(f"({feed.delivered_at} >= '{p}')::INT" for p in streams.PAUSES)}
                AS load_date)
            FROM staged_{name}""" for name, feed in FEEDS.items()}
    for table, select_sql in WAREHOUSE_TABLES.items():
        actual_df = job.vault.read(table).withColumn("load_date", batch_number)
        sql = with_shared_ctes(
            f"FROM ({select_sql.replace('staged_', 'batched_')})", **batched_ctes
        )
        assert_tables_equal(actual_df.toArrow(), run_duckdb_query(odd_dir, sql))


def test_batch_stopped_between_tables_resumes_with_same_load_time(spark, root):
    model = PAYMENT_MODEL.only("dds_hub_user", "dds_link_user_account")
    rows = {"user_id": 1, "account": "A", "pay_date": "2020-01-01"}, {
        "pay_date": "2020-01-01"
    }
    copy_to_landing(
        {"payment": create_raw_df(spark, PAYMENT, *rows)}, f"{root}-landing"
    )
    stopped_job = VaultStream(
        spark, root, model, should_stop=lambda table: "link" in table
    )
    with pytest.raises(
        StreamingQueryException, match="stopped before dds_link_user_account"
    ):
        stopped_job.catch_up(f"{root}-landing")
    load_dates_at_stop = row_multiset(
        stopped_job.vault.read("dds_hub_user"), "load_date"
    )
    assert list(load_dates_at_stop.values()) == [2]

    resumed_job = VaultStream(spark, root, model)
    resumed_job.catch_up(f"{root}-landing")
    for table in model.tables:
        assert (
            row_multiset(resumed_job.vault.read(table), "load_date")
            == load_dates_at_stop
        )


def test_invalid_timestamps_are_quarantined_and_late_records_stored_separately(
    spark, tmp_path
):
    cutoff_ms = to_epoch_millis(datetime(2020, 5, 29))
    timestamps = [cutoff_ms, cutoff_ms - 1, -1, None]
    landing_dir = f"{tmp_path}/landing"
    copy_to_landing(
        {
            "traffic": create_raw_df(
                spark, TRAFFIC, *({"timestamp": ts} for ts in timestamps)
            )
        },
        landing_dir,
    )
    lake_job = traffic.LakeTrafficStream(spark, f"{tmp_path}/lake")
    daily_job = traffic.DeviceDailyStream(spark, f"{tmp_path}/daily")
    for job in lake_job, daily_job:
        job.catch_up(landing_dir)
    assert row_multiset(spark.read.parquet(lake_job.quarantine_path), "timestamp") == {
        -1: 1,
        None: 1,
    }
    late_df = spark.read.parquet(daily_job.late_path)
    assert row_multiset(late_df, "event") == {
        datetime(2020, 5, 28, 23, 59, 59, 999_000): 1
    }
    assert set(row_multiset(daily_job.read(), "record_count", "late_count")) == {
        (1, 0),
        (0, 1),
    }


def test_dedup_drops_duplicates_across_years_but_keeps_formatting_variants(spark, root):
    years = range(2020, 2024)
    amounts = "10", "10.0", "ten", "10"
    rows = [
        {"pay_date": "2020-01-01", "sum": amount, "landed_at": datetime(year, 6, 1)}
        for year, amount in zip(years, amounts)
    ]
    job = payments.PaymentDedupStream(spark, root)
    pauses = [datetime(2021, 1, 1)]
    replay(
        job,
        {"payment": create_raw_df(spark, PAYMENT, *rows)},
        f"{root}-landing",
        pauses,
    )
    assert row_multiset(job.read(), "sum") == {10: 2}
    assert row_multiset(job.quarantine.read(), "sum") == {"ten": 1}


def test_batch_lookups_prune_month_partitions(spark, root, capsys):
    monthly_rows = (
        {"pay_date": f"2020-0{n}-01", "billing_period": f"2020-0{n}"} for n in (1, 2)
    )
    raw_df = create_raw_df(
        spark, PAYMENT, *(row | {"user_id": 1, "sum": "1"} for row in monthly_rows)
    )
    copy_to_landing(
        {"payment": raw_df, "billing": create_raw_df(spark, FEEDS["billing"])},
        f"{root}-landing",
    )
    dedup_job = payments.PaymentDedupStream(spark, f"{root}/dedup")
    match_job = payments.BillMatchStream(spark, f"{root}/match")
    for job in dedup_job, match_job:
        job.catch_up(f"{root}-landing")
    for stored_df in dedup_job.fingerprints([202001]), match_job.entries(["2020-01"]):
        stored_df.explain("formatted")
        assert re.search(
            r"PartitionFilters: .*month#\d+ = 2020-?01", capsys.readouterr().out
        )
        assert stored_df.count() == 1


@pytest.mark.parametrize("accounts", [("^^", None), (None, "^^")])
def test_link_row_is_independent_of_null_and_placeholder_arrival_order(
    spark, root, accounts
):
    rows = [
        {"user_id": 1, "account": account, "pay_date": "2020-01-01"}
        | {"landed_at": datetime(year, 6, 1)}
        for year, account in enumerate(accounts, 2020)
    ]
    raw_df = create_raw_df(
        spark, PAYMENT, *rows, {"user_id": 2, "pay_date": "31.05.2016"}
    )
    job = VaultStream(spark, root, USER_ACCOUNT_MODEL)
    replay(job, {"payment": raw_df}, f"{root}-landing", [datetime(2021, 1, 1)])
    assert row_multiset(job.vault.read("dds_link_user_account"), "account_pk") == {
        None: 1
    }
    assert row_multiset(
        spark.read.parquet(job.quarantine_path("payment")), "pay_date"
    ) == {"31.05.2016": 1}
