"""Append-only tables with exactly-once writes."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from vaultloom.functions.names import quoted
from vaultloom.operators.frames import (
    Schema,
    conform_to_schema,
    empty_frame,
    to_struct_type,
)
from vaultloom.storage import catalog
from vaultloom.storage.folders import (
    file_sizes,
    glob,
    read_json_sidecar,
    remove_if_created_by_run,
    write_folder,
    write_json_sidecar,
)
from vaultloom.storage.rewriting import PartitionRewriter

log = logging.getLogger(__name__)

FILE_BYTES = 256 << 20
# Also cap rows per file: one task writes each file, and highly compressible data takes minutes.
FILE_ROWS = 4_000_000
MAX_LIVE_FOLDERS = 32

_LABEL = re.compile(r"[\w.@-]+")
_NUMBERED = re.compile(r"([a-z]+)-(\d{10})")
_COMPACTED = "compacted"
_LOAD_COLUMN = StructField("load", StringType())


@dataclass(frozen=True)
class Index:
    """A compact summary of `columns`, computed by `build` and read instead of the full data."""

    columns: Sequence[str]
    build: Callable[[DataFrame], DataFrame]


def format_sequence_label(prefix: str, number: int) -> str:
    """Return a label like `batch-0000000007`. Consecutive labels can be stored as one range."""
    return f"{prefix}-{number:010d}"


class AppendTable:
    """A Parquet table with one `load=<label>` subfolder per append.

    An append is committed once Spark writes its `_SUCCESS` marker. Readers ignore uncommitted
    subfolders, and a retry with the same label overwrites them, so a restarted job can resume from
    storage alone. A compaction is also an append, whose metadata lists the folders that it
    supersedes as soon as it commits.

    Each subfolder can be further partitioned by the `partition_by` columns. If `name` is given, the
    table is registered in the catalog, with the label exposed as the `load` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        index: Index | None = None,
        name: str | None = None,
    ) -> None:
        if name:
            catalog.check_table_ownership(spark, name, path)
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self.index = index
        self.name = name
        full_schema = StructType([*self.schema, _LOAD_COLUMN])
        self.rewriter = PartitionRewriter(
            spark,
            path,
            full_schema,
            _LOAD_COLUMN.name,
            self._replace,
            self._settle,
            partition_by,
        )

    def folder(self, label: str) -> str:
        """Return the folder path of the append with this label."""
        if not _LABEL.fullmatch(label):
            raise ValueError(f"not usable as a folder name: {label!r}")
        return f"{self.path}/load={label}"

    def labels(self) -> list[str]:
        """Return the sorted labels of committed appends not superseded by a compaction."""
        committed, superseded_ranges = self._listing()
        return [
            label
            for label in committed
            if not _in_label_ranges(label, superseded_ranges)
        ]

    def history(self) -> list[str]:
        """Return all labels ever committed. A superseded range may keep only its endpoints."""
        committed, superseded_ranges = self._listing()
        return sorted(
            {*committed, *(label for bounds in superseded_ranges for label in bounds)}
        )

    def has(self, label: str) -> bool:
        """Return whether this label has been committed, even if it was later compacted."""
        committed, superseded_ranges = self._listing()
        return label in committed or _in_label_ranges(label, superseded_ranges)

    def note(self, label: str) -> Any:
        """Return the metadata stored with an append, or None if there is none."""
        return read_json_sidecar(self.spark, self._note_path(label))

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the committed appends. Later appends do not change the result."""
        return conform_to_schema(
            self._labelled(self.labels() if labels is None else labels), self.schema
        )

    def read_as_stored(self) -> DataFrame:
        """Read the table with the merged schema of its files instead of the declared schema."""
        folders = [self.folder(label) for label in self.labels()]
        return (
            self.spark.read.parquet(*folders, mergeSchema=True)
            if folders
            else self.read()
        )

    def read_index(self) -> DataFrame:
        """Read the indexes of compacted folders, plus the index columns of uncompacted appends."""
        if not self.index:
            return self.read()
        labels = self.labels()
        uncompacted_df = self._labelled(
            [label for label in labels if not _is_compacted(label)]
        )
        projected_df = uncompacted_df.selectExpr(*map(quoted, self.index.columns))
        index_paths = [
            self._index_folder(label) for label in labels if _is_compacted(label)
        ]
        if not index_paths:
            return projected_df
        return projected_df.union(
            self.spark.read.schema(projected_df.schema).parquet(*index_paths)
        )

    def rows_added(self, labels: Sequence[str] | None = None) -> int:
        """Return the total row count recorded at write time, regardless of current file content."""

        def get_row_count(label: str) -> int:
            recorded_count = read_json_sidecar(self.spark, self._count_path(label))
            return (
                self.read([label]).count() if recorded_count is None else recorded_count
            )

        return sum(map(get_row_count, self.labels() if labels is None else labels))

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each live data file, grouped by label."""
        pattern = "*/" * len(self.partition_by) + "part-*"
        folders = {label: self.folder(label) for label in self.labels()}
        return {
            label: file_sizes(self.spark, path, pattern)
            for label, path in folders.items()
        }

    def append(
        self,
        rows: DataFrame,
        label: str,
        metadata: object = None,
        max_files: int | None = None,
    ) -> None:
        """Append `rows` idempotently, skipping the write if `label` is already committed."""
        folder = self.folder(label)
        if self.has(label):
            log.info("skipped %s, which is already finished", folder)
            return
        if metadata is not None:
            write_json_sidecar(self.spark, self._note_path(label), metadata)
        self._write(rows, label, max_files)
        self.publish()
        log.info("appended %s", folder)

    def compact(self, target_file_bytes: int = FILE_BYTES) -> None:
        """Compact folders whose files average at most half `target_file_bytes` and `FILE_ROWS`."""
        candidates = {
            label: sizes
            for label, sizes in self.file_sizes().items()
            if 2 * sum(sizes) <= len(sizes) * target_file_bytes
            and 2 * self.rows_added([label]) <= len(sizes) * FILE_ROWS
        }
        self._merge(candidates, target_file_bytes)

    def limit_folders(self, max_folders: int = MAX_LIVE_FOLDERS) -> None:
        """Run a size-tiered compaction once there are more than `max_folders` live folders.

        A folder is included only if the smaller ones add up to its size, so a row is rewritten
        about once each time the table doubles. Folders superseded by the previous compaction are
        cleaned up only now, which gives their readers time to finish.
        """
        if len(self.labels()) <= max_folders:
            return
        self.release_superseded()
        candidates = sorted(self.file_sizes().items(), key=lambda item: sum(item[1]))
        total_bytes = sum(sum(sizes) for _, sizes in candidates)
        while (
            len(candidates) > max(max_folders // 2, 2)
            and 2 * sum(candidates[-1][1]) > total_bytes
        ):
            total_bytes -= sum(candidates.pop()[1])
        self._merge(dict(candidates), FILE_BYTES)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to expire."""
        committed, superseded_ranges = self._listing()
        labels = [
            label for label in committed if _in_label_ranges(label, superseded_ranges)
        ]
        indexed_labels = filter(_is_compacted, labels) if self.index else ()
        return [*map(self._index_folder, indexed_labels), *map(self.folder, labels)]

    def release_superseded(self) -> list[str]:
        """Delete the `superseded_folders` created by this run, and return the remaining ones."""
        return [
            x
            for x in self.superseded_folders()
            if not remove_if_created_by_run(self.spark, x)
        ]

    def delete_rows(self, key: Column, delete_keys_df: DataFrame) -> None:
        """Delete rows whose `key` matches the `doomed_key` column of `delete_keys_df`.

        Applies to every committed folder, including superseded ones.
        """
        self.rewriter.delete(
            lambda: self._labelled(self._listing()[0]), key, delete_keys_df
        )

    def publish(self) -> None:
        """Register the table in the catalog and sync its partitions, if it has a `name`."""
        if self.name:
            full_schema = StructType([*self.schema, _LOAD_COLUMN])
            catalog.publish(
                self.spark, self.name, self.path, full_schema, "load", self.labels()
            )

    def _note_path(self, label: str) -> str:
        return f"{self.path}/_notes/{label}.json"

    def _count_path(self, label: str) -> str:
        return f"{self.folder(label)}/_rows"

    def _index_folder(self, label: str) -> str:
        return f"{self.path}/_index/{label}"

    def _listing(self) -> tuple[list[str], list[list[str]]]:
        """Return the committed labels and the label ranges superseded by compactions."""
        markers = glob(self.spark, self.path, "load=*/_SUCCESS")
        committed = sorted(
            marker.split("/")[-2].removeprefix("load=") for marker in markers
        )
        compactions = list(filter(_is_compacted, committed))
        return committed, self.note(compactions[-1]) if compactions else []

    def _labelled(self, labels: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, _LOAD_COLUMN])
        if not labels:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, labels))

    def _write(self, rows: DataFrame, label: str, max_files: int | None = None) -> None:
        rows = conform_to_schema(rows, self.schema)
        observation = Observation()
        self._write_index(rows, label)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        elif max_files:
            rows = rows.coalesce(max_files)
        observed_df = rows.observe(observation, count("*").alias("rows"))
        write_folder(observed_df, self.folder(label), self.partition_by)
        write_json_sidecar(
            self.spark, self._count_path(label), observation.get.get("rows", 0)
        )

    def _write_index(self, rows: DataFrame, label: str) -> None:
        if self.index and _is_compacted(label):
            write_folder(self.index.build(rows), self._index_folder(label))

    def _replace(self, rows: DataFrame, labels: Sequence[str]) -> None:
        for label in labels:
            self._write(rows.where(col(_LOAD_COLUMN.name) == label), label)

    def _settle(self, labels: Sequence[str]) -> None:
        for label in labels:
            rows = self.read([label])
            self._write_index(rows, label)
            write_json_sidecar(self.spark, self._count_path(label), rows.count())
        self.publish()

    def _merge(
        self, sizes_by_label: dict[str, list[int]], target_file_bytes: int
    ) -> None:
        all_sizes = [size for sizes in sizes_by_label.values() for size in sizes]
        row_count = self.rows_added(list(sizes_by_label))
        min_files_by_rows = min(math.ceil(row_count / FILE_ROWS), len(all_sizes))
        target_files = max(
            math.ceil(sum(all_sizes) / target_file_bytes), min_files_by_rows, 1
        )
        if len(sizes_by_label) <= 1 and target_files >= len(all_sizes):
            return
        committed, superseded_ranges = self._listing()
        compaction_ids = (
            int(_NUMBERED.fullmatch(label)[2])
            for label in committed
            if _is_compacted(label)
        )
        label = format_sequence_label(_COMPACTED, max(compaction_ids, default=-1) + 1)
        ranges = _merge_label_ranges(
            [*superseded_ranges, *([source, source] for source in sizes_by_label)]
        )
        self.append(self.read(list(sizes_by_label)), label, ranges, target_files)
        write_json_sidecar(self.spark, self._count_path(label), row_count)


def _is_compacted(label: str) -> bool:
    return label.startswith(f"{_COMPACTED}-")


def _in_label_ranges(label: str, ranges: Iterable[Sequence[str]]) -> bool:
    return any(first <= label <= last for first, last in ranges)


def _merge_label_ranges(spans: Iterable[Sequence[str]]) -> list[list[str]]:
    """Merge inclusive `[first, last]` label ranges whose sequence numbers are consecutive."""
    merged: list[list[str]] = []
    for first, last in sorted(spans):
        match = _NUMBERED.fullmatch(first)
        if (
            merged
            and match
            and merged[-1][1] == format_sequence_label(match[1], int(match[2]) - 1)
        ):
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
