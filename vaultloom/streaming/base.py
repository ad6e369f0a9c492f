"""Shared base class and sinks for streaming jobs.

Rows can arrive years late and must still be processed, so no job uses a watermark. State is kept
only per output row, and everything else is looked up in the stored tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vaultloom.session import configure_session
from vaultloom.sources.feeds import FEEDS, Inputs
from vaultloom.storage.append_table import format_sequence_label
from vaultloom.storage.keyed_table import KeyedTable


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's append label. A replayed batch reuses its label and is skipped."""
    return format_sequence_label("batch", batch_id)


def file_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet stream writer. Readers see only files committed to the file sink's log."""
    return df.writeStream.format("parquet").option("path", path)


class StreamJob(ABC):
    """A job that streams `feeds` from a landing directory and writes its tables under `root`.

    Checkpoints are also stored under `root`, so a new instance resumes where the last one stopped.
    """

    feeds: Sequence[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = root

    @abstractmethod
    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by query name, from each feed's raw stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def open(self, landing_path: str, **options: str) -> Inputs:
        """Open the raw streams. Options such as `maxBytesPerTrigger` go to Spark's file source."""
        return {
            feed: FEEDS[feed].read_stream(self.spark, landing_path, **options)
            for feed in self.feeds
        }

    def start(self, streams: Inputs, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries on streams from any source. The default trigger is once a minute."""
        return [
            writer.option("checkpointLocation", f"{self.root}/_progress/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers(streams).items()
        ]

    def catch_up(self, landing_path: str, **options: str) -> None:
        """Process all currently available data, then stop."""
        _await_all(self.start(self.open(landing_path, **options), availableNow=True))

    def follow(self, landing_path: str, interval: str, **options: str) -> None:
        """Process new data every `interval`, such as '10 minutes', until stopped."""
        _await_all(
            self.start(self.open(landing_path, **options), processingTime=interval)
        )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


class UpsertSink:
    """A sink that upserts each micro-batch into a table by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.table = KeyedTable(
            spark, path, f"{schema}, batch_id bigint", keys, ["batch_id"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. A replay writes the same rows with the same version."""
        self.table.merge(batch_df.withColumn("batch_id", lit(batch_id)))

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated groups of a streaming aggregation."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.merge)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read().drop("batch_id")
