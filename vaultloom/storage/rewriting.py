"""Crash-safe row deletion from stored partitions: an interruption never loses retained rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultloom.operators.frames import Schema, empty_frame
from vaultloom.storage.folders import (
    glob,
    move_data,
    partition_path,
    read_json_sidecar,
    remove_if_created_by_run,
    write_folder,
    write_json_sidecar,
)


@dataclass(frozen=True)
class PartitionRewriter:
    """Rewrites partitions of the table at `path`, which is partitioned by `column`.

    Overwriting a partition is not atomic, so retained rows are first staged in a journal with the
    same layout as the table. `replace` then truncates the affected partitions, the journal's files
    are moved into place, and `settle` is called with the partition values. Each row is written
    once, and every step is idempotent.
    """

    spark: SparkSession
    path: str
    schema: Schema
    column: str
    replace: Callable[[DataFrame, list], None]
    settle: Callable[[list], None]
    split_by: Sequence[str] = ()

    def delete(
        self,
        read_table: Callable[[], DataFrame],
        key: Column,
        delete_keys_df: DataFrame,
    ) -> None:
        """Delete rows whose `key` matches a `doomed_key`, rewriting only affected partitions."""
        self.finish()
        df = read_table()
        join_condition = key == col("doomed_key")
        partitions_df = (
            df.join(delete_keys_df, join_condition, "left_semi")
            .select(self.column)
            .distinct()
        )
        if partitions := sorted(row[0] for row in partitions_df.collect()):
            affected_df = df.where(col(self.column).isin(partitions))
            retained_df = affected_df.join(delete_keys_df, join_condition, "left_anti")
            write_folder(retained_df, self._journal, [self.column, *self.split_by])
            write_json_sidecar(self.spark, f"{self._journal}.json", partitions)
            self.finish()

    def finish(self) -> None:
        """Complete the pending rewrite, if a fully written journal exists."""
        if partitions := read_json_sidecar(self.spark, f"{self._journal}.json"):
            if not read_json_sidecar(self.spark, f"{self._journal}/_emptied"):
                self.replace(self._unpartitioned_rows(), partitions)
                write_json_sidecar(self.spark, f"{self._journal}/_emptied", True)
            for value in partitions:
                source_path = partition_path(self._journal, [self.column], [value])
                move_data(
                    self.spark,
                    source_path,
                    partition_path(self.path, [self.column], [value]),
                )
            self.settle(partitions)
            write_json_sidecar(self.spark, f"{self._journal}.json", [])
            remove_if_created_by_run(self.spark, self._journal)

    def _unpartitioned_rows(self) -> DataFrame:
        """Return the rows of a legacy unpartitioned journal, or an empty DataFrame otherwise."""
        if glob(self.spark, self._journal, "part-*"):
            return self.spark.read.parquet(self._journal)
        return empty_frame(self.spark, self.schema)

    @property
    def _journal(self) -> str:
        return f"{self.path}/_notes/rewrite"
