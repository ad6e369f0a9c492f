"""Helpers to list and overwrite folders on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat_ws

log = logging.getLogger(__name__)

Partition = tuple[str, ...]

PARQUET_OPTIONS = {
    # A task reads whole row groups, and a 128 MB row group could hold many millions of narrow rows.
    "parquet.block.row.count.limit": "250000",
    # Snappy does not compress hex-encoded hashes, while Zstandard halves their size.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Folders created by this run. Only these are ever deleted.
_made_here: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(spark: SparkSession, root: str, pattern: str) -> Sequence[Any]:
    escaped_root = re.sub(r"[*?\[\]{}]", r"\\\g<0>", root)
    fs, path = _resolve_hadoop_path(spark, f"{escaped_root}/{pattern}")
    return fs.globStatus(path) or ()


def glob(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths under `root` that match a Hadoop glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, root, pattern)
    )


def file_sizes(spark: SparkSession, root: str, pattern: str) -> list[int]:
    """Return the size in bytes of each file under `root` that matches a Hadoop glob pattern."""
    return [status.getLen() for status in _glob_status(spark, root, pattern)]


def list_empty_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Return the path and modification time (epoch milliseconds) of each empty file under `root`.

    Spark's readers skip empty files. As in Spark, names that start with `_` or `.` are ignored.
    """
    fs, path = _resolve_hadoop_path(spark, root)
    qualified_root = fs.makeQualified(path).toString()
    statuses = fs.listFiles(path, True)
    empty_files = []
    while statuses.hasNext():
        status = statuses.next()
        if not status.getLen():
            empty_files.append(
                (status.getPath().toString(), status.getModificationTime())
            )
    return [
        file
        for file in empty_files
        if not re.search(r"/[_.]", file[0].removeprefix(qualified_root))
    ]


def write_json_sidecar(spark: SparkSession, path: str, note: object) -> None:
    """Write a small metadata value to a JSON sidecar file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(f"{json.dumps(note)}\n".encode())


def read_json_sidecar(spark: SparkSession, path: str) -> Any:
    """Return the value from `write_json_sidecar`, or None if the file is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        content = bytes(file.readAllBytes())
    return json.loads(content) if content.endswith(b"\n") else None


def write_folder(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet folder with `rows`, writing a `_SUCCESS` marker on commit."""
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if not fs.exists(hadoop_path):
        _made_here.add(path)
    writer = rows.write.options(**PARQUET_OPTIONS)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )


def remove_if_created_by_run(spark: SparkSession, path: str) -> bool:
    """Delete a folder if `write_folder` created it in this run. Return whether it was deleted."""
    if path not in _made_here:
        return False
    _made_here.remove(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.delete(hadoop_path, True)


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files from the `source` folder into `target` without rewriting them."""
    for status in _glob_status(spark, source, "[^_.]*"):
        fs, destination = _resolve_hadoop_path(
            spark, f"{target}/{status.getPath().getName()}"
        )
        if not fs.rename(status.getPath(), destination):
            raise OSError(f"could not move {status.getPath()} to {target}")


def partition_path(root: str, columns: Sequence[str], values: Sequence[object]) -> str:
    """The folder of one partition, such as `root/year=2020/rocket=all`."""
    return "/".join(
        [root, *(f"{column}={value}" for column, value in zip(columns, values))]
    )


def list_partitions(
    spark: SparkSession, root: str, columns: Sequence[str]
) -> list[Partition]:
    """Return the partition values parsed from the folder names under `root`."""
    folders = glob(spark, root, "/".join(f"{column}=*" for column in columns))
    return [
        tuple(name.partition("=")[2] for name in folder.split("/")[-len(columns) :])
        for folder in folders
    ]


def replace_partitions(
    rows: DataFrame,
    root: str,
    columns: Sequence[str],
    in_scope: Callable[[Partition], bool],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions matching `in_scope` with `rows`, leaving the others unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows. The write therefore
    records which ones did, and the remaining in-scope partitions are overwritten with empty data.
    """
    if file_format == "parquet":
        options = PARQUET_OPTIONS | options
    existing_partitions = list_partitions(rows.sparkSession, root, columns)
    stale = set(filter(in_scope, existing_partitions))
    observation = Observation()
    partition_key = concat_ws("/", *columns)
    output_df = (
        rows.observe(observation, collect_set(partition_key).alias("written"))
        if stale
        else rows
    )
    output_df.write.option("partitionOverwriteMode", "dynamic").save(
        root, file_format, "overwrite", list(columns), **options
    )
    if stale:
        stale -= {tuple(key.split("/")) for key in observation.get.get("written", ())}
    for values in sorted(stale):
        empty_df = rows.drop(*columns).limit(0)
        empty_df.write.save(
            partition_path(root, columns, values), file_format, "overwrite"
        )
    log.info("replaced partitions of %s, of which %d are now empty", root, len(stale))


def write_and_read_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as a new Parquet table at `path` and read it back."""
    rows.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
