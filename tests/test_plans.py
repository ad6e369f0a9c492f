"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, when

from tests.rows import create_raw_df
from tests.sessions import create_default_session
from vaultloom.jobs.ods import Ods, build_ods_rows, get_rejected_rows
from vaultloom.operators.deltas import current_rows
from vaultloom.operators.keys import first_per_key, anti_join_on_keys
from vaultloom.operators.staging import filter_by_years, stage
from vaultloom.plans.telecom import PAYMENT_STAGE, SAT_DEVICE
from vaultloom.queries.catalog import QUERIES
from vaultloom.queries.workspace import build_vault
from vaultloom.session import MAX_BROADCAST_ROWS
from vaultloom.sources.feeds import PAYMENT, TRAFFIC


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark):
    """Create a DataFrame in which two thirds of the rows share one key."""
    key = when(col("id") % 3 > 0, -1).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).select("id", key.alias("key"))


def test_year_filter_is_pushed_down_to_raw_files(spark, sample_dir, plan_of):
    traffic_plan = plan_of(
        build_ods_rows("traffic", TRAFFIC.read(spark, sample_dir), [2020])
    )
    assert "GreaterThanOrEqual(timestamp,1577836800000)" in traffic_plan
    assert "LessThan(timestamp,1609459200000)" in traffic_plan
    payment_plan = plan_of(
        build_ods_rows("payment", PAYMENT.read(spark, sample_dir), [2020])
    )
    assert "GreaterThanOrEqual(pay_date,2020-),LessThan(pay_date,2020.)" in payment_plan


def test_invalid_traffic_filter_allows_row_group_skipping(spark, sample_dir, plan_of):
    rejected_df = TRAFFIC.read(spark, sample_dir).where(~TRAFFIC.is_readable())
    assert (
        "Or(LessThan(timestamp,0),GreaterThan(timestamp,253402300799999))"
        in plan_of(rejected_df)
    )


def test_raw_values_are_validated_once_and_unused_columns_are_pruned(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_ods_rows("payment", PAYMENT.read(spark, sample_dir)).select(
            "user_id", "year"
        )
    )
    assert plan.count("RLIKE") == len(PAYMENT.formats)
    assert "ReadSchema: struct<user_id:bigint,pay_date:string,sum:string>" in plan


def test_staging_one_year_prunes_partitions_without_shuffle(
    spark, sample_dir, root, plan_of
):
    ods = Ods(spark, root)
    ods.reload_table("payment", PAYMENT.read(spark, sample_dir))
    plan = plan_of(
        stage(
            filter_by_years(ods.read("payment"), PAYMENT_STAGE, [2020]), PAYMENT_STAGE
        )
    )
    assert re.search(r"PartitionFilters: .*year#\d+ = 2020", plan)
    assert "Exchange" not in plan


def test_rejected_row_filters_are_pushed_down_to_raw_files(spark, sample_dir, plan_of):
    is_recent = expr("landed_at > TIMESTAMP '2020-01-01'")
    plan = plan_of(
        get_rejected_rows("payment", PAYMENT.read(spark, sample_dir), [2020], is_recent)
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(pay_date,2020\.\).*GreaterThan\(landed_at", plan
    )


def test_staging_uses_two_scans_regardless_of_year_count(spark, root, plan_of):
    yearly_payments = ({"pay_date": f"{year}-01-01"} for year in range(2010, 2040))
    create_raw_df(spark, PAYMENT, *yearly_payments).write.parquet(PAYMENT.path(root))
    staged_df = QUERIES["stage_payment"].run(spark, root)
    assert (staged_df.count(), plan_of(staged_df, "simple").count("FileScan")) == (
        30,
        2,
    )


def test_current_rows_does_not_shuffle_satellite(spark, sample_dir, plan_of):
    session = create_default_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    satellite_df = build_vault(session, sample_dir, SAT_DEVICE).read(SAT_DEVICE.table)
    plan = plan_of(current_rows(SAT_DEVICE, satellite_df, satellite_df))
    assert "hashpartitioning" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(load_date", plan)


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(first_per_key(create_skewed_df(spark), ["key"], ["id"]), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "limit, strategy", [(1000, "BroadcastHashJoin"), (999, "skew=true")]
)
def test_lookup_uses_broadcast_within_limit_and_skew_join_above(
    spark, plan_of, limit, strategy
):
    session = create_default_session(spark)
    session.conf.set(MAX_BROADCAST_ROWS.setting, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    unmatched_df = anti_join_on_keys(
        create_skewed_df(session), session.range(1000).toDF("key"), ["key"]
    ).distinct()
    assert unmatched_df.toArrow().num_rows == 90_000 - 334
    assert strategy in plan_of(unmatched_df, "simple")


@pytest.mark.parametrize("name", [name for name in QUERIES if name.startswith("mart_")])
def test_marts_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name].run(spark, sample_dir))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)
