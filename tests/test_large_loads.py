"""Tests that the memory, runtime and storage of vault loads stay bounded as the input grows."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, octet_length, spark_partition_id

from tests.rows import row_multiset, get_data_file_mtimes
from tests.sessions import create_default_session, create_low_limit_session
from vaultloom.jobs.ods import build_ods_inputs
from vaultloom.jobs.vault import Vault
from vaultloom.jobs.warehouse import Warehouse, materialize_typed_inputs
from vaultloom.operators.deltas import table_delta
from vaultloom.operators.frames import empty_frame
from vaultloom.operators.keys import prepare_lookup, bloom_prefilter
from vaultloom.operators.staging import filter_by_years, scheduled_load_date, stage
from vaultloom.plans import telecom
from vaultloom.quality import inventory
from vaultloom.quality.vault_audits import satellite_integrity
from vaultloom.quality.vault_suites import check_vault, build_model_suites
from vaultloom.session import get_shared_dir, small_tasks
from vaultloom.storage import append_table, folders, rewriting
from vaultloom.storage.append_table import AppendTable, Index
from vaultloom.storage.year_table import YearPartitionedTable
from vaultloom.streaming.replay import replay
from vaultloom.streaming.vault import VaultStream

YEARS = range(2019, 2021)
DEVICE_SATELLITE_MODEL = telecom.WAREHOUSE_MODEL.only(telecom.SAT_DEVICE.table)


def generate_traffic_df(spark, num_rows):
    """Generate raw traffic for one device, with unique IPs, alternating between 2019 and 2020."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS user_id",
        "unix_millis(make_timestamp(2019 + int(id % 2), 1, 1, 0, 0, 0)) + id * 1000 AS timestamp",
        "'d001' AS device_id",
        "concat('10.0.', id div 256, '.', id % 256) AS device_ip_addr",
        "id + 1 AS bytes_sent",
        "id + 2 AS bytes_received",
        "TIMESTAMP '2021-01-01' AS landed_at",
    )


@pytest.fixture
def coarse(spark):
    """Return a session with one shuffle partition and a target of about 500 rows per task."""
    session = create_low_limit_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.vaultloom.taskRows", "500")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def count_rows_per_file(directory):
    return [pq.read_metadata(path).num_rows for path in get_data_file_mtimes(directory)]


def test_load_splits_skewed_parent_key_across_tasks(coarse, root):
    Vault(coarse, root, DEVICE_SATELLITE_MODEL).load(
        build_ods_inputs({"traffic": generate_traffic_df(coarse, 4000)}), YEARS
    )
    assert (
        sum(count_rows_per_file(root)) == 4000 and max(count_rows_per_file(root)) < 700
    )


def test_load_preserves_session_config(spark, root):
    session = create_default_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1GB")
    session.conf.set("spark.vaultloom.taskRows", "1")
    original_conf = session.conf.getAll
    sources = build_ods_inputs({"traffic": generate_traffic_df(session, 10)})
    Vault(session, root, DEVICE_SATELLITE_MODEL).load(
        sources, YEARS, datetime(2022, 2, 2)
    )
    assert session.conf.getAll == original_conf


def test_large_file_is_split_into_row_groups(spark, root):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "2020 AS year")
    YearPartitionedTable(spark, root, "id bigint, year int").replace(df, [2020])
    assert [
        pq.read_metadata(path).num_row_groups for path in get_data_file_mtimes(root)
    ] == [3]


def test_year_partitioned_sources_allow_partition_pruning(spark, capsys):
    sources = materialize_typed_inputs(
        DEVICE_SATELLITE_MODEL,
        {"traffic": generate_traffic_df(spark, 10)},
        YEARS,
        by_year=True,
    )
    df = filter_by_years(sources["traffic"], telecom.TRAFFIC_STAGE, [2020])
    df.explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2020", capsys.readouterr().out)
    assert row_multiset(df, "user_id") == dict.fromkeys([1, 3, 5, 7, 9], 1)


def test_compaction_builds_index_in_parallel_for_single_file(spark, root):
    partition_id_index = Index(
        ["id"], lambda df: df.select(spark_partition_id().alias("id"))
    )
    table = AppendTable(spark, root, "id int", index=partition_id_index)
    table.append(spark.range(40, numPartitions=4), "first")
    table.compact()
    assert count_rows_per_file(table.folder(*table.labels())) == [40]
    assert len(row_multiset(table.read_index())) > 1


def test_compaction_splits_narrow_rows_across_tasks(spark, root, monkeypatch):
    monkeypatch.setattr(append_table, "FILE_ROWS", 40)
    table = AppendTable(spark, root, "id int")
    table.append(spark.range(80, numPartitions=8), "first")
    for _ in range(2):
        table.compact()
        assert table.labels() == ["compacted-0000000000"]
        assert len(count_rows_per_file(table.folder(*table.labels()))) == 2
    assert row_multiset(table.read()) == dict.fromkeys(range(80), 1)


def test_large_batch_is_materialized_by_feed_and_loaded_in_parallel(coarse, root):
    def list_batch_dirs():
        return folders.glob(coarse, get_shared_dir(coarse), "batch-*/feed=traffic")

    dirs_during_load = []
    job = VaultStream(
        coarse,
        root,
        DEVICE_SATELLITE_MODEL,
        should_stop=lambda _: dirs_during_load.extend(list_batch_dirs()),
    )
    replay(job, {"traffic": generate_traffic_df(coarse, 4000)}, f"{root}-landing", [])
    row_counts = count_rows_per_file(f"{root}/{telecom.SAT_DEVICE.table}")
    assert sum(row_counts) == 4000 and max(row_counts) < 700
    assert len(dirs_during_load) == 1 and list_batch_dirs() == []


def test_stored_hash_compresses_to_near_16_bytes(spark, root):
    table = AppendTable(spark, root, "key string")
    table.append(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key"),
        "first",
    )
    assert sum(table.file_sizes()["first"]) < 20 * 20_000


@pytest.fixture
def three_years(spark, root):
    table = YearPartitionedTable(spark, root, "id bigint, year int")
    table.replace(
        spark.range(6).selectExpr("id", "2018 + id div 2 AS year"), range(2018, 2021)
    )
    return table


def test_interrupted_delete_writes_remaining_rows_once(spark, three_years, monkeypatch):
    def move_then_fail(spark, source, target):
        journal_files.update(
            path.name for path in get_data_file_mtimes(f"{three_years.path}/_notes")
        )
        folders.move_data(spark, source, target)
        raise InterruptedError

    journal_files = set()
    delete_keys_df = spark.range(1, 5).toDF("doomed_key")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewriting, "move_data", move_then_fail)
        three_years.delete_rows(col("id"), delete_keys_df)
    three_years.delete_rows(col("id"), delete_keys_df)
    assert row_multiset(three_years.read()) == {(0, 2018): 1, (5, 2020): 1}
    files = get_data_file_mtimes(three_years.path)
    assert {
        path.name for path in files if pq.read_metadata(path).num_rows
    } == journal_files


def test_rewrite_recovers_from_unpartitioned_journal(spark, three_years):
    journal_path = f"{three_years.path}/_notes/rewrite"
    folders.write_folder(three_years.read().where("id = 0"), journal_path)
    folders.write_json_sidecar(spark, f"{journal_path}.json", [2018, 2019])
    three_years.rewriter.finish()
    assert row_multiset(three_years.read(), "id") == {0: 1, 4: 1, 5: 1}


def test_satellite_audit_counts_all_rows_of_multi_file_load(coarse, root):
    model = telecom.WAREHOUSE_MODEL.only(
        telecom.HUB_DEVICE.table, telecom.SAT_DEVICE.table
    )
    vault = Vault(coarse, root, model)
    vault.load(build_ods_inputs({"traffic": generate_traffic_df(coarse, 4000)}), YEARS)
    assert max(count_rows_per_file(root)) < 700
    assert row_multiset(
        satellite_integrity(vault), "satellite_rows", "orphan_refs"
    ) == {(4000, 0): 1}


def assert_hashed_after_the_last_shuffle(spark, capsys, table):
    model = telecom.WAREHOUSE_MODEL
    staged_df = stage(
        build_ods_inputs({"traffic": generate_traffic_df(spark, 10)})["traffic"],
        telecom.TRAFFIC_STAGE,
    )
    existing_df = empty_frame(spark, model.schema_of(table))
    load_dates = [*map(scheduled_load_date, YEARS)]
    delta_df = table_delta(
        model, table, {"traffic": staged_df}, existing_df, [load_dates]
    )
    delta_df.explain()
    assert "md5" not in capsys.readouterr().out.split("Exchange", 1)[1]
    assert row_multiset(delta_df, *table.columns) == row_multiset(
        staged_df, *table.columns
    )


def test_satellite_backfill_computes_hashes_after_shuffle(strained, capsys):
    assert_hashed_after_the_last_shuffle(strained, capsys, telecom.SAT_DEVICE)


@pytest.mark.parametrize("length, broadcast", [(30, True), (3000, False)])
def test_lookup_with_long_strings_is_not_broadcast(spark, capsys, length, broadcast):
    session = create_low_limit_session(spark)
    session.conf.set("spark.vaultloom.maxBroadcastRows", "100")
    text_df = session.range(10).selectExpr(f"lpad(string(id), {length}, 'x') AS text")
    text_df.join(prepare_lookup(text_df, text="text"), "text").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    key_counts = row_multiset(
        bloom_prefilter(df, df.where("id IS NULL OR id < 5000"), ["id"])
    )
    assert (
        all(key_counts[key] == 1 for key in [None, *range(1, 5000)])
        and len(key_counts) < 5050
    )


def test_link_computes_hashes_after_shuffle(strained, capsys):
    assert_hashed_after_the_last_shuffle(strained, capsys, telecom.LINK_USER_DEVICE)


def get_max_stage_tasks(spark, job_group, action):
    """Run `action` and return the highest task count among its Spark stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage_info.numTasks for stage_info in stages if stage_info)


def test_yearly_distinct_key_count_scales_parallelism(coarse, root):
    def check_counts():
        df = coarse.range(4000, numPartitions=2).selectExpr(
            "2020 AS year", "id div 2 AS key"
        )
        assert row_multiset(inventory.yearly_additions({"t": df})) == {
            ("t", 2020, 4000, 2000): 1
        }

    assert get_max_stage_tasks(coarse, root, check_counts) > 2


def test_refill_splits_load_across_tasks(coarse, root):
    warehouse = Warehouse(coarse, root, DEVICE_SATELLITE_MODEL)
    warehouse.refill(
        {"traffic": generate_traffic_df(coarse, 4000)}, YEARS, datetime(2021, 7, 1)
    )
    row_counts = count_rows_per_file(f"{root}/{telecom.SAT_DEVICE.table}")
    assert sum(row_counts) == 4000 and max(row_counts) < 700


def test_table_totals_use_binary_keys_and_scale_parallelism(coarse, root):
    def check_counts():
        assert row_multiset(
            inventory.table_totals(tables), "row_count", "key_count"
        ) == {(4000, 4000): 1}

    vault = Vault(coarse, root, telecom.WAREHOUSE_MODEL.only(telecom.HUB_ACCOUNT.table))
    hub = vault.tables[telecom.HUB_ACCOUNT.table]
    keys_df = coarse.range(4000, numPartitions=2).selectExpr(
        "md5(string(id)) AS account_pk"
    )
    hub.append(keys_df.unionByName(hub.read(), allowMissingColumns=True), "first")
    tables = inventory.vault_tables(vault)
    assert row_multiset(
        tables[telecom.HUB_ACCOUNT.table].select(octet_length("key"))
    ) == {16: 4000}
    assert get_max_stage_tasks(coarse, root, check_counts) > 3


def test_quality_suites_pass_on_multi_file_load(coarse, root):
    model = telecom.WAREHOUSE_MODEL.only(telecom.LINK_USER_DEVICE.table)
    vault = Vault(coarse, root, model)
    vault.load(build_ods_inputs({"traffic": generate_traffic_df(coarse, 4000)}), YEARS)
    assert (
        sum(count_rows_per_file(root)) == 4000 and max(count_rows_per_file(root)) < 700
    )
    assert row_multiset(
        check_vault(vault, build_model_suites(model, {})), "success"
    ) == {True: 4}


def create_users_vault(spark, root, *tables):
    """Create a vault in which each of `tables` holds 10,000 user keys in a single file."""
    vault = Vault(
        spark, root, telecom.WAREHOUSE_MODEL.only(*(table.table for table in tables))
    )
    keys_df = spark.range(10_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS user_pk"
    )
    for table in vault.tables.values():
        table.append(
            keys_df.unionByName(table.read(), allowMissingColumns=True), "first"
        )
    return vault


def test_satellite_audit_scales_parallelism_with_key_count(coarse, root):
    def run_audit():
        assert row_multiset(
            satellite_integrity(vault), "described_keys", "success"
        ) == {(10_000, True): 1}

    vault = create_users_vault(coarse, root, telecom.HUB_USER, telecom.SAT_USER)
    assert get_max_stage_tasks(coarse, root, run_audit) >= 20


@pytest.mark.parametrize("key", ["id", "id div 1000000"], ids=["even", "hot"])
def test_small_tasks_limits_join_partition_size(spark, root, key):
    session = create_low_limit_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    ids_df = session.range(800_000, numPartitions=16)
    df = ids_df.selectExpr(f"{key} AS key", "md5(string(id)) AS hash")
    with small_tasks(session, 800_000):
        joined_df = df.join(
            prepare_lookup(session.range(10).toDF("key")), "key", "left"
        )
        folders.write_folder(joined_df, root)
    assert (
        sum(count_rows_per_file(root)) == 800_000
        and max(count_rows_per_file(root)) <= 200_000
    )


@pytest.mark.parametrize("as_batch", [False, True], ids=["refill", "batch"])
def test_small_load_scales_parallelism_with_existing_key_count(
    spark, coarse, root, as_batch
):
    def run_load():
        if as_batch:
            warehouse.vault.load_batch(
                build_ods_inputs(late_feeds), "late", datetime(2021, 7, 1), 10
            )
        else:
            warehouse.refill(late_feeds, YEARS, datetime(2021, 7, 1))

    model = telecom.WAREHOUSE_MODEL.only(telecom.LINK_USER_DEVICE.table)
    Vault(spark, root, model).load(
        build_ods_inputs({"traffic": generate_traffic_df(spark, 10_000)}), YEARS
    )
    late_feeds = {
        "traffic": generate_traffic_df(coarse, 10_005).where("user_id >= 9995")
    }
    warehouse = Warehouse(coarse, root, model)
    assert get_max_stage_tasks(coarse, root, run_load) >= 20
    assert warehouse.vault.read(telecom.LINK_USER_DEVICE.table).count() == 10_005


def test_quality_suite_distinct_count_scales_parallelism(coarse, root):
    def run_checks():
        report_df = check_vault(vault, build_model_suites(vault.model, {}))
        distinct_count_df = report_df.where("check_name = 'distinct_count'")
        assert row_multiset(distinct_count_df, "observed", "success") == {
            (10_000, True): 1
        }

    vault = create_users_vault(coarse, root, telecom.HUB_USER)
    assert get_max_stage_tasks(coarse, root, run_checks) >= 20
