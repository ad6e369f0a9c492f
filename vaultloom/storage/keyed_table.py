"""Upsert tables that keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from vaultloom.operators.frames import Schema, conform_to_schema
from vaultloom.operators.keys import first_per_key
from vaultloom.storage.append_table import AppendTable

# Number of delta writes allowed before a merge writes a new full snapshot.
MAX_DELTAS = 32


class KeyedTable:
    """Merge-on-read upserts on plain Parquet, keeping the highest `version` of each key.

    Merges are idempotent and order-independent, so batches may arrive late or be replayed. Each
    merge is atomic and never modifies existing files. It writes only a delta until `max_deltas`
    deltas have accumulated, and then writes a new full snapshot of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        version: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        self.keys = keys
        self.version = version
        self.max_deltas = max_deltas
        self._parts = AppendTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_labels = self._live(self._parts.labels())
        df = self._parts.read(live_labels)
        return self._winners(df) if len(live_labels) > 1 else df

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert `changes_df`: insert new keys and update those that have a newer version."""
        labels = self._parts.labels()
        live_labels = self._live(labels)
        sequence_number = int(labels[-1].partition("-")[0]) + 1 if labels else 0
        df = conform_to_schema(changes_df, self._parts.schema)
        if 0 < len(live_labels) <= self.max_deltas:
            self._parts.append(self._winners(df), f"{sequence_number:010d}-delta")
        else:
            df = df.unionByName(self._parts.read(live_labels))
            self._parts.append(self._winners(df), f"{sequence_number:010d}-full")

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to expire."""
        labels = self._parts.labels()
        superseded = labels[: len(labels) - len(self._live(labels))]
        return [self._parts.folder(label) for label in superseded]

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self.keys, [desc_nulls_last(name) for name in self.version]
        )

    @staticmethod
    def _live(labels: list[str]) -> list[str]:
        """Return the labels of the latest full snapshot and all subsequent deltas."""
        snapshot_indices = [
            i for i, label in enumerate(labels) if label.endswith("-full")
        ]
        return labels[snapshot_indices[-1] :] if snapshot_indices else labels
