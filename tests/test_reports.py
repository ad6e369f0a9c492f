"""Test reports against hand-computed results, with rows on both sides of every boundary."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.rows import (
    row_multiset,
    to_epoch_millis,
    create_df,
    md5_hex,
    create_raw_df,
    collect_dicts,
)
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.learning.volume_bounds import check_volume_trends
from vaultloom.marts import finance, histories, traffic, vault_views
from vaultloom.plans.telecom import WAREHOUSE_MODEL
from vaultloom.quality import vault_audits
from vaultloom.sources.feeds import (
    BILLING,
    FEEDS,
    ISSUE,
    MASTER,
    MASTER_EDITS,
    PAYMENT,
    TRAFFIC,
)
from vaultloom.streaming.payments import BillMatchStream
from vaultloom.streaming.replay import replay

NEW_YEAR = datetime(2020, 1, 1)


def create_typed_df(spark, feed, *rows):
    return feed.sound(create_raw_df(spark, feed, *rows))


def make_charge_row(day, amount=1, **more):
    return {"user_id": 1, "created_at": str(day), "sum": str(amount)} | more


def make_payment_row(day, amount=1, **more):
    return {"user_id": 1, "pay_date": str(day), "sum": str(amount)} | more


def usage(time, **more):
    return {"user_id": 1, "timestamp": to_epoch_millis(time)} | more


def test_aging_buckets_end_at_30_90_and_365_days(spark):
    as_of = date(2020, 12, 31)
    amounts_by_age = {
        -1: 1,
        0: 2,
        30: 4,
        31: 8,
        90: 16,
        91: 32,
        365: 64,
        366: 128,
        400: 256,
    }
    charges = [
        make_charge_row(as_of - timedelta(age), amount)
        for age, amount in amounts_by_age.items()
    ]
    payments = (
        make_payment_row(as_of, 260),
        make_payment_row(as_of, -10),
        make_payment_row(as_of + timedelta(1), 99),
    )
    aging_df = finance.receivables_aging(
        create_typed_df(spark, BILLING, *charges, make_charge_row(as_of, -34)),
        create_typed_df(spark, PAYMENT, *payments),
        as_of,
    )
    assert list(row_multiset(aging_df)) == [
        (1, 226, 6, 24, 96, 100, date(2019, 12, 31))
    ]


def test_running_balance_excludes_invalid_billing_periods(spark):
    amounts_by_period = {" 2020-01 ": 100, "2020-12": 50, "2020-13": 1, "2020-00": 2}
    charges = (
        make_charge_row("2020-01-01", amount, billing_period=p)
        for p, amount in amounts_by_period.items()
    )
    payment = make_payment_row("2021-01-01", 120, billing_period="2020-02")
    balances_df = finance.user_balances(
        create_typed_df(spark, BILLING, *charges),
        create_typed_df(spark, PAYMENT, payment),
    )
    assert sorted(row_multiset(balances_df)) == [
        (1, "2020-01", 100, 0, 100),
        (1, "2020-02", 0, 120, -20),
        (1, "2020-12", 50, 0, 30),
    ]


def test_session_spans_exact_30_minute_gap_and_year_boundary(spark):
    first_ts = NEW_YEAR - timedelta(minutes=10)
    second_ts = first_ts + timedelta(minutes=30)
    third_ts = second_ts + timedelta(minutes=30, milliseconds=1)
    traffic_df = create_typed_df(
        spark, TRAFFIC, *map(usage, [first_ts, second_ts, second_ts, third_ts])
    )
    sessions = row_multiset(
        traffic.traffic_sessions(traffic_df), "started_at", "ended_at", "record_count"
    )
    assert set(sessions) == {(first_ts, second_ts, 3), (third_ts, third_ts, 1)}


def test_tariff_is_effective_from_start_of_billing_day(spark):
    tariffs = (
        ("2020-01-02 23:00:00", " mini"),
        ("2020-01-02", "Maxi"),
        ("2020-01-03", " "),
    )
    charges_df = create_typed_df(
        spark,
        BILLING,
        *(make_charge_row(day, tariff=tariff) for day, tariff in tariffs),
    )
    midnight = datetime(2020, 1, 2)
    bytes_by_time = {
        midnight - timedelta(milliseconds=1): 1,
        midnight: 2,
        datetime(2020, 9, 1): 4,
    }
    traffic_df = create_typed_df(
        spark,
        TRAFFIC,
        *(usage(time, bytes_received=n) for time, n in bytes_by_time.items()),
    )
    assert set(row_multiset(traffic.traffic_by_tariff(traffic_df, charges_df))) == {
        (2020, None, 1, 1, 1),
        (2020, "MINI", 2, 1, 6),
    }


def test_payment_matches_from_31_days_before_to_45_days_after_bill(spark, root):
    bill_date = date(2020, 3, 1)
    period = {"billing_period": "2020-02"}
    amounts_by_offset = {-32: 1, -31: 2, 45: 4, 46: 8}
    payments = (
        make_payment_row(bill_date + timedelta(days), amount, **period)
        for days, amount in amounts_by_offset.items()
    )
    bill = make_charge_row(bill_date, 6, landed_at=datetime(2021, 6, 1), **period)
    feeds = {
        "billing": create_raw_df(spark, BILLING, bill),
        "payment": create_raw_df(spark, PAYMENT, *payments),
    }
    job = BillMatchStream(spark, root)
    replay(job, feeds, f"{root}-landing", [datetime(2021, 1, 1)])
    assert list(row_multiset(job.read())) == [(1, "2020-02", bill_date, 6, 2, 6, True)]


def test_user_history_has_gap_between_delete_and_restore(spark):
    january, february, march, april = (
        datetime(2020, month, 1) for month in range(1, 5)
    )
    states = [
        (january, "north", False),
        (february, "north", True),
        (march, "north", False),
        (april, "overruled", False),
        (april, "south", False),
    ]
    edits = (
        {
            "edit_id": edit_id,
            "id": 1,
            "edited_at": time,
            "district": district,
            "is_deleted": is_deleted,
        }
        for edit_id, (time, district, is_deleted) in enumerate(states)
    )
    history_df = histories.user_history(
        create_raw_df(spark, MASTER, {"id": 1, "district": "north"}),
        create_raw_df(spark, MASTER_EDITS, *edits),
    )
    assert set(
        row_multiset(history_df, "version_no", "district", "valid_from", "valid_to")
    ) == {
        (1, "north", None, february),
        (2, "north", march, april),
        (3, "south", april, None),
    }


def test_service_span_runs_from_connect_to_next_disconnect(spark):
    events = [(1, "Disconnect"), (2, "Connect"), (3, "Connect"), (4, "disconnect")]
    events += [(5, "Disconnect"), (6, "Disconnect"), (6, "Connect"), (7, "Connect")]
    tickets = (
        {
            "user_id": "001",
            "service": " tv",
            "start_time": f"2020-01-0{day}",
            "title": title,
        }
        for day, title in events
    )
    spans = row_multiset(
        histories.service_spans(create_typed_df(spark, ISSUE, *tickets))
    )
    assert {
        (user, service, start.day, end and end.day)
        for user, service, start, end in spans
    } == {
        (1, "TV", 2, 5),
        (1, "TV", 6, 6),
        (1, "TV", 7, None),
    }


@pytest.mark.parametrize("count, success", [(12, False), (13, True), (14, False)])
def test_monthly_volume_must_match_exact_linear_trend(spark, count, success):
    pay_dates = [date(2019, month, 28) for month in range(1, 13) for _ in range(month)]
    pay_dates += [date(2018, 12, 31)] * 50 + [date(2020, 1, 1)] * count
    payments_df = create_df(spark, "pay_date date", [(day,) for day in pay_dates])
    [result] = row_multiset(
        check_volume_trends({"payment": payments_df}, date(2020, 1, 1))
    )
    assert result == ("payment", date(2020, 1, 1), count, 13, 0, success)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Return a warehouse loaded with two users.

    User 1 pays for one billing period across two years. User 2's service and tariff codes
    differ only in the position of the `||` delimiter.
    """
    december_fields = {
        "billing_period": "2019-12",
        "pay_doc_type": "MIR",
        "account": "A",
    }
    rows_by_feed = {
        "payment": [
            *[make_payment_row("2019-12-20", 10, phone="111", **december_fields)] * 2,
            make_payment_row("2020-01-05", 5, phone="333", **december_fields),
            make_payment_row(
                "2020-02-05", 7, phone="222", billing_period="2020-01", account="B"
            ),
        ],
        "billing": [
            make_charge_row(
                "2019-12-01", service="tv", tariff="Mini", billing_period="2019-12"
            ),
            make_charge_row(
                "2020-01-01", service=" TV", tariff="Mini", billing_period="2020-01"
            ),
            make_charge_row("2020-01-01", user_id=2, service="a||b", tariff="c"),
            make_charge_row("2020-01-01", user_id=2, service="a", tariff="b||c"),
        ],
        "issue": [],
        "traffic": [
            usage(NEW_YEAR, device_id=device) for device in ("d001", "D001 ", None)
        ],
        "mdm": [
            {
                "id": 1,
                "district": "north",
                "registered_at": datetime(2018, 12, 31, 23, 59),
            }
        ],
    }
    dwh = Warehouse(spark, str(tmp_path_factory.mktemp("reports")))
    dwh.load(
        {
            feed: create_raw_df(spark, FEEDS[feed], *rows)
            for feed, rows in rows_by_feed.items()
        }
    )
    return dwh


def test_point_in_time_includes_load_at_snapshot_timestamp(warehouse):
    pit_df = vault_views.user_point_in_time(warehouse.vault, [2018, 2019, 2020, 2021])
    years = {
        (user, *(time and time.year for time in times))
        for user, *times in row_multiset(pit_df)
    }
    assert years == {
        (md5_hex("1"), 2019, None, None, 2019),
        (md5_hex("1"), 2020, 2020, 2020, 2019),
        (md5_hex("1"), 2021, 2021, 2021, 2019),
        (md5_hex("2"), 2021, None, None, None),
    }


def test_bridge_repeats_user_services_for_each_account(warehouse):
    assert row_multiset(vault_views.account_service_bridge(warehouse.vault)) == {
        (
            md5_hex(account),
            md5_hex("1"),
            md5_hex("TV"),
            date(2019, 12, 1),
            date(2020, 1, 1),
            2,
            1,
        ): 1
        for account in "AB"
    }


def test_current_users_returns_latest_phone_not_max(warehouse):
    users_df = vault_views.current_users(warehouse.vault)
    assert set(
        row_multiset(
            users_df, "user_key", "district", "phone", "account_count", "device_count"
        )
    ) == {
        ("1", "north", "222", 2, 1),
        ("2", None, None, 0, 0),
    }


def test_reconciliation_reports_duplicate_and_instalment_dropped_by_link(warehouse):
    report_df = vault_audits.reconcile(warehouse.ods_tables(), warehouse.vault)
    assert set(row_multiset(report_df.where("feed = 'payment'").drop("feed"))) == {
        (2019, "rows", 2, 1, False),
        (2019, "users", 1, 1, True),
        (2019, "amount", 20, 10, False),
        (2020, "rows", 2, 1, False),
        (2020, "users", 1, 1, True),
        (2020, "amount", 12, 7, False),
    }


def test_delimiter_in_business_key_causes_link_key_collision(warehouse):
    [collision] = collect_dicts(
        vault_audits.link_key_collisions(warehouse.ods_tables(), WAREHOUSE_MODEL)
    )
    assert list(collision.values())[1:] == [md5_hex("2||^^||A||B||C"), 2, 2]
