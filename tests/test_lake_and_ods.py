"""Tests for the two typed layers: the lake (lenient parsing) and the ODS (strict parsing)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.rows import (
    row_multiset,
    get_data_file_mtimes,
    to_epoch_millis,
    create_raw_df,
)
from vaultloom.jobs.lake import USER_TRAFFIC_MART, Lake
from vaultloom.jobs.master_data import UserMaster
from vaultloom.jobs.ods import UNKNOWN_YEAR, Ods
from vaultloom.sources.feeds import MASTER, MASTER_EDITS, PAYMENT, TRAFFIC, read_inputs

# The malformed values are synthetic test data.
PAYMENTS = (
    {"user_id": 1, "pay_date": "2013-12-31 23:59:59", "sum": "-12.75"},
    {"user_id": 1, "pay_date": "2013-12-31 23:59:59", "sum": "-12.75"},
    {"user_id": 2, "pay_date": "2014-01-01", "sum": "340,50"},
    {"user_id": 3, "pay_date": " 2014-01-02", "sum": None},
    {"user_id": 4, "pay_date": "31.05.2016", "sum": "1"},
    {"user_id": 5, "pay_date": None, "sum": "1"},
    {"user_id": 6, "pay_date": "2011-06-01", "sum": "1"},
)


def make_traffic_row(user_id, year, bytes_received):
    epoch_millis = to_epoch_millis(datetime(year, 6, 1))
    return {
        "user_id": user_id,
        "timestamp": epoch_millis,
        "bytes_received": bytes_received,
    }


def test_lake_keeps_rows_with_parseable_date(spark, root):
    lake = Lake(spark, root)
    lake.load({"payment": create_raw_df(spark, PAYMENT, *PAYMENTS)})
    assert row_multiset(lake.read("ods_payment"), "user_id", "pay_date", "sum") == {
        (1, date(2013, 12, 31), -12): 2,
        (2, date(2014, 1, 1), None): 1,
        (3, date(2014, 1, 2), None): 1,
    }


def test_lake_load_year_overwrites_only_target_mart_partition(spark, root):
    lake = Lake(spark, root)
    lake.load(
        {
            "traffic": create_raw_df(
                spark,
                TRAFFIC,
                make_traffic_row(1, 2019, 5),
                make_traffic_row(2, 2020, 5),
            )
        }
    )
    updated_rows = (
        make_traffic_row(1, 2019, 99),
        make_traffic_row(1, 2020, 1),
        make_traffic_row(1, 2020, 4),
        make_traffic_row(None, 2020, None),
    )
    for _ in range(2):
        lake.load_year({"traffic": create_raw_df(spark, TRAFFIC, *updated_rows)}, 2020)
        assert row_multiset(lake.read(USER_TRAFFIC_MART)) == {
            (1, 5, 5, 5.0, 2019): 1,
            (1, 4, 1, 2.5, 2020): 1,
            (None, None, None, None, 2020): 1,
        }


def test_backfill_clears_partitions_without_source_rows(spark, root):
    lake = Lake(spark, root)
    lake.load(
        {
            "traffic": create_raw_df(
                spark, TRAFFIC, *(make_traffic_row(1, year, 5) for year in (2013, 2016))
            )
        }
    )
    lake.load(
        {"traffic": create_raw_df(spark, TRAFFIC, make_traffic_row(1, 2014, 5))},
        range(2013, 2016),
    )
    for table in ("ods_traffic", USER_TRAFFIC_MART):
        assert row_multiset(lake.read(table), "year") == {2014: 1, 2016: 1}


def test_ods_quarantines_malformed_rows_with_raw_values(spark, root):
    ods = Ods(spark, root)
    inputs = {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS)}
    for years in range(2010, 2021), [2013], [2014]:
        ods.reload(inputs, years)
        assert row_multiset(ods.read("payment"), "user_id", "sum", "year") == {
            (1, Decimal("-12.75"), 2013): 2,
            (3, None, 2014): 1,
            (6, Decimal(1), 2011): 1,
        }
        assert row_multiset(
            ods.quarantine("payment").read(), "pay_date", "sum", "year"
        ) == {
            ("2014-01-01", "340,50", 2014): 1,
            ("31.05.2016", "1", UNKNOWN_YEAR): 1,
        }


def test_unknown_year_rows_are_quarantined_once_regardless_of_landing_time(spark, root):
    ods, rows = Ods(spark, root), []
    for pay_date, landing_year in (
        ("first", 2019),
        ("later", 2020),
        ("tied", 2020),
        ("backdated", 2015),
    ):
        rows.append({"pay_date": pay_date, "landed_at": datetime(landing_year, 1, 1)})
        ods.reload_quarantine("payment", create_raw_df(spark, PAYMENT, *rows), [2020])
        assert row_multiset(ods.quarantine("payment").read(), "pay_date") == {
            r["pay_date"]: 1 for r in rows
        }


def test_corrected_row_is_removed_from_quarantine(spark, root):
    ods = Ods(spark, root)
    for amount in "340,50", "340.50":
        ods.reload(
            {
                "payment": create_raw_df(
                    spark, PAYMENT, {"pay_date": "2014-01-01", "sum": amount}
                )
            }
        )
    assert ods.quarantine("payment").read().isEmpty()
    assert row_multiset(ods.read("payment"), "sum") == {Decimal("340.50"): 1}


def test_reloads_only_years_with_valid_late_arriving_rows(spark, root):
    ods = Ods(spark, root)
    late_arrival = {"landed_at": datetime(2021, 1, 1)}
    ods.reload({"payment": create_raw_df(spark, PAYMENT, *PAYMENTS)})
    mtimes_before = get_data_file_mtimes(f"{root}/ods_payment/year=2014")
    late_rows = late_arrival | {"pay_date": "2013-01-01"}, late_arrival | {
        "pay_date": "2014-01-01",
        "sum": "n/a",
    }
    inputs = {"payment": create_raw_df(spark, PAYMENT, *PAYMENTS, *late_rows)}
    assert ods.reload_late_years(inputs, since=late_arrival["landed_at"]) == {
        "payment": [2013]
    }
    assert row_multiset(ods.read("payment"), "year") == {2011: 1, 2013: 3, 2014: 1}
    assert get_data_file_mtimes(f"{root}/ods_payment/year=2014") == mtimes_before


def test_reads_master_data_from_catalog_table(spark, sample_dir):
    master_df = MASTER.read(spark, sample_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS mdm")
    master_df.select(*reversed(master_df.columns)).write.format("orc").saveAsTable(
        "mdm.user"
    )
    assert row_multiset(
        read_inputs(spark, "/no/feeds", ["mdm"], master="mdm.user")["mdm"]
    ) == row_multiset(master_df)


def test_stale_edit_does_not_overwrite_newer_or_restore_deleted_record(spark, root):
    def make_edit(edit_id, user_id, year, district):
        metadata = {"edit_id": edit_id, "edited_at": datetime(year, 1, 1)}
        return metadata | {
            "id": user_id,
            "district": district,
            "is_deleted": district is None,
        }

    master = UserMaster(spark, root)
    newer_edits = (
        make_edit(1, 1, 2020, "tied"),
        make_edit(2, 1, 2020, "new"),
        make_edit(3, 2, 2020, None),
    )
    older_edits = (
        make_edit(4, 1, 2019, "old"),
        make_edit(5, 2, 2019, "old"),
        make_edit(6, 4, 2019, "added"),
    )
    for batch in newer_edits, older_edits, older_edits:
        master.apply_edits(create_raw_df(spark, MASTER_EDITS, *batch))
    initial_records = ({"id": user_id, "district": "first"} for user_id in (1, 2, 3))
    master.add_records(create_raw_df(spark, MASTER, *initial_records))
    assert row_multiset(master.read(), "id", "district") == {
        (1, "new"): 1,
        (3, "first"): 1,
        (4, "added"): 1,
    }
