"""Tests for year-partitioned, append-only and keyed tables, and the shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import count, raise_error

from tests.rows import row_multiset, get_data_file_mtimes, create_df
from vaultloom import session
from vaultloom.storage import append_table, folders
from vaultloom.storage.append_table import AppendTable, format_sequence_label
from vaultloom.storage.folders import write_and_read_parquet
from vaultloom.storage.keyed_table import KeyedTable
from vaultloom.storage.year_table import YearPartitionedTable

YEARLY_SCHEMA = "name string, year int"
VERSIONED_SCHEMA = "id bigint, name string, version bigint"


def with_write_failure(df):
    """Return a DataFrame that raises an error while it is being written."""
    return df.repartition(2).withColumn("name", raise_error("lost").cast("string"))


@pytest.fixture
def yearly(spark, root):
    table = YearPartitionedTable(spark, root, YEARLY_SCHEMA)
    table.replace(
        create_df(spark, YEARLY_SCHEMA, [("a", 2013), ("b", 2014), ("c", 2015)]),
        range(2013, 2016),
    )
    return table


def test_unwritten_tables_are_empty(spark, root):
    keyed_table = KeyedTable(spark, root, YEARLY_SCHEMA, ["name"], ["year"])
    for table in (
        YearPartitionedTable(spark, root, YEARLY_SCHEMA),
        AppendTable(spark, root, YEARLY_SCHEMA),
        keyed_table,
    ):
        assert table.read().dtypes == [("name", "string"), ("year", "int")]
        assert table.read().isEmpty()


def test_replace_overwrites_or_clears_only_target_partitions(spark, yearly):
    mtimes_before = get_data_file_mtimes(f"{yearly.path}/year=2015")
    yearly.replace(
        create_df(spark, YEARLY_SCHEMA, [("new", 2013), ("stray", 2015)]), [2013, 2014]
    )
    assert row_multiset(yearly.read()) == {("new", 2013): 1, ("c", 2015): 1}
    assert get_data_file_mtimes(f"{yearly.path}/year=2015") == mtimes_before


def test_replace_with_empty_df_clears_partition(spark, yearly):
    yearly.replace(create_df(spark, YEARLY_SCHEMA, []), [2014])
    assert set(row_multiset(yearly.read(), "year")) == {2013, 2015}


def test_failed_replace_preserves_existing_rows(spark, yearly):
    rows_before = row_multiset(yearly.read())
    with pytest.raises(PySparkException, match="lost"):
        yearly.replace(
            with_write_failure(create_df(spark, YEARLY_SCHEMA, [("x", 2013)])),
            [2013, 2014],
        )
    assert row_multiset(yearly.read()) == rows_before


def test_delete_removes_partition_files(yearly):
    files = get_data_file_mtimes(f"{yearly.path}/year=2013")
    yearly.delete(2013)
    yearly.delete(1999)
    assert set(row_multiset(yearly.read(), "year")) == {2014, 2015}
    assert not any(path.exists() for path in files)


def test_append_is_idempotent_and_resolves_columns_by_name(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/a folder", YEARLY_SCHEMA)
    table.append(create_df(spark, "year int, name string", [(2013, "a")]), "first")
    snapshot_df = table.read()
    table.append(create_df(spark, YEARLY_SCHEMA, [("again", 2013)]), "first")
    table.append(create_df(spark, YEARLY_SCHEMA, [("b", 2014)]), "second")
    assert row_multiset(table.read(), "name") == {"a": 1, "b": 1}
    assert row_multiset(snapshot_df, "name") == {"a": 1}


def test_uncommitted_append_is_ignored_and_overwritten_on_retry(spark, root):
    table = AppendTable(spark, root, YEARLY_SCHEMA)
    writer = create_df(spark, YEARLY_SCHEMA, [("partial", 2013)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(table.folder("first"))
    assert not table.has("first") and table.read().isEmpty()
    table.append(create_df(spark, YEARLY_SCHEMA, [("whole", 2013)]), "first")
    assert row_multiset(table.read(), "name") == {"whole": 1}


def create_table_with_appends(spark, root, num_batches):
    table = AppendTable(spark, root, "id bigint")
    for batch_id in range(num_batches):
        table.append(
            spark.range(batch_id, batch_id + 1, 1, 1),
            format_sequence_label("batch", batch_id),
        )
        table.limit_folders(8)
    return table


def test_folder_count_stays_bounded_and_all_batches_stay_committed(spark, root):
    table = create_table_with_appends(spark, root, 200)
    assert len(table.labels()) <= 8 and len(list(Path(root).glob("load=*"))) <= 17
    assert row_multiset(table.read()) == dict.fromkeys(range(200), 1)
    assert table.rows_added() == 200
    assert [
        table.has(format_sequence_label("batch", n)) for n in (0, 77, 199, 200)
    ] == [1, 1, 1, 0]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, root, monkeypatch
):
    def fail_before_commit(df, path, *args):
        folders.write_folder(df, path, *args)
        Path(path, "_SUCCESS").unlink()
        raise KeyboardInterrupt

    table = create_table_with_appends(spark, root, 3)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(append_table, "write_folder", fail_before_commit)
        table.compact()
    table.append(spark.range(3, 4), "later")
    assert row_multiset(table.read()) == dict.fromkeys(range(4), 1)
    table.compact()
    assert row_multiset(table.read()) == dict.fromkeys(range(4), 1)
    assert table.release_superseded() == [] and len(get_data_file_mtimes(root)) == 1


def test_folders_from_previous_run_are_reported_but_not_deleted(
    spark, root, monkeypatch
):
    table = create_table_with_appends(spark, root, 2)
    mtimes_before = get_data_file_mtimes(root)
    monkeypatch.setattr(folders, "_made_here", set())
    table.compact()
    assert len(table.release_superseded()) == 2
    assert mtimes_before.items() <= get_data_file_mtimes(root).items()
    assert row_multiset(table.read()) == {0: 1, 1: 1}


def test_small_merge_writes_only_delta_rows(spark, root):
    table = KeyedTable(spark, root, VERSIONED_SCHEMA, ["id"], ["version"])
    table.merge(
        create_df(spark, VERSIONED_SCHEMA, [(row_id, "old", 1) for row_id in range(50)])
    )
    table.merge(create_df(spark, VERSIONED_SCHEMA, [(7, "new", 2)]))
    assert spark.read.parquet(f"{root}/load=*-delta").count() == 1
    assert row_multiset(table.read(), "name") == {"old": 49, "new": 1}


def test_append_rejects_path_traversal_in_label(spark, root):
    with pytest.raises(ValueError, match="folder name"):
        AppendTable(spark, root, YEARLY_SCHEMA).append(
            create_df(spark, YEARLY_SCHEMA, []), "x/../../other"
        )


@pytest.mark.parametrize("max_deltas", [0, 2])
def test_merge_is_order_independent_and_idempotent(spark, root, max_deltas):
    table = KeyedTable(spark, root, VERSIONED_SCHEMA, ["id"], ["version"], max_deltas)
    newer = [(1, "new", 5), (None, "keyless", 2)]
    older = [(1, "old", 4), (2, "only", None), (None, "old keyless", 1)]
    for batch in newer, older, older, newer, older:
        table.merge(create_df(spark, VERSIONED_SCHEMA, batch))
    assert row_multiset(table.read(), "name") == {"new": 1, "only": 1, "keyless": 1}
    assert len(table.superseded_folders()) == (3 if max_deltas else 4)


def test_write_and_read_parquet_rejects_existing_path(spark, yearly):
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_read_parquet(spark.range(1), yearly.path)


def test_checkpoints_use_configured_directory(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    df, metrics = session.checkpoint_with_metrics(spark.range(5), rows=count("*"))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert metrics == {"rows": df.count()} == {"rows": 5}
    assert Path(session.new_scratch_path(spark, "anything")).parent == shared_dir


def test_cluster_requires_checkpoint_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


def test_configure_session_sets_utc_and_preserves_existing_tuning(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    new_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    session.configure_session(new_session)
    assert new_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert new_session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "2"


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
