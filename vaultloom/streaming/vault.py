"""Streaming Data Vault ingestion, with one load per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from vaultloom.jobs.ods import build_ods_rows
from vaultloom.jobs.vault import StopCheck, Vault
from vaultloom.operators.frames import empty_frame, union_by_name, union_with_label
from vaultloom.plans import telecom
from vaultloom.plans.model import VaultModel
from vaultloom.quality.inventory import table_totals, vault_tables
from vaultloom.session import new_scratch_path
from vaultloom.sources.feeds import EVENT_FEEDS, FEEDS, Inputs
from vaultloom.storage.folders import remove_if_created_by_run, write_folder
from vaultloom.streaming.base import StreamJob, batch_label, file_writer

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Enforce unique keys: at one load a minute, a null-key row per load would soon outnumber real rows.
USER_HUB_MODEL = VaultModel(
    stages=[telecom.WAREHOUSE_MODEL.stage(feed) for feed in EVENT_FEEDS],
    hubs=[replace(telecom.HUB_USER, stages=EVENT_FEEDS, unique_keys=True)],
)
USER_ACCOUNT_MODEL = VaultModel(
    stages=[telecom.PAYMENT_STAGE],
    hubs=[
        replace(hub, stages=("payment",), unique_keys=True)
        for hub in (telecom.HUB_USER, telecom.HUB_ACCOUNT)
    ],
    links=[replace(telecom.LINK_USER_ACCOUNT, unique_keys=True)],
)


class VaultStream(StreamJob):
    """Loads `model` with the same rules as the yearly job: hubs, then links, then satellites.

    All feeds share one query, so each micro-batch is a single load across them. The load time is
    the batch timestamp, which Spark preserves when it replays the batch after a restart; tables
    that already contain the batch are then skipped. Unparseable rows are quarantined unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: VaultModel = telecom.WAREHOUSE_MODEL,
        should_stop: StopCheck | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.vault = Vault(spark, root, model, should_stop)
        self.feeds = model.stage_names

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        typed_streams = {
            feed: build_ods_rows(feed, streams[feed]).select(
                self.vault.model.used_columns(feed)
            )
            for feed in self.feeds
        }
        combined_df = union_with_label("feed", typed_streams).withColumn(
            "batch_time", current_timestamp()
        )
        quarantine_writers = {
            f"{feed}_quarantine": file_writer(
                streams[feed].where(~FEEDS[feed].is_readable()),
                self.quarantine_path(feed),
            )
            for feed in self.feeds
            if FEEDS[feed].formats
        }
        return {
            "vault": combined_df.writeStream.foreachBatch(self.load),
            **quarantine_writers,
        }

    def quarantine_path(self, feed: str) -> str:
        """Return the Parquet directory for a feed's unparseable rows."""
        return f"{self.root}/stream_quarantine/{feed}"

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch into every vault table.

        The load scans the batch dozens of times, each time for a few columns of one feed. The
        batch is therefore materialized as Parquet partitioned by feed: a cache that has spilled to
        disk would be read in full on every scan.
        """
        if self.vault.model.keeps_only_keys:
            batch_df = batch_df.distinct()
        scratch_path = new_scratch_path(self.spark, "batch")
        observation = Observation()
        metric_exprs = count("*").alias("rows"), F.max(unix_micros("batch_time")).alias(
            "micros"
        )
        observed_df = batch_df.observe(observation, *metric_exprs).drop("batch_time")
        try:
            write_folder(observed_df, scratch_path, ["feed"])
            if row_count := observation.get.get("rows"):
                materialized_df = self.spark.read.schema(observed_df.schema).parquet(
                    scratch_path
                )
                load_time = _EPOCH + timedelta(microseconds=observation.get["micros"])
                self.vault.load_batch(
                    self._sources(materialized_df),
                    batch_label(batch_id),
                    load_time,
                    row_count,
                )
        finally:
            remove_if_created_by_run(self.spark, scratch_path)

    def read(self) -> DataFrame:
        """Return the row count and distinct key count of each vault table."""
        return table_totals(vault_tables(self.vault))

    def _sources(self, batch_df: DataFrame) -> Inputs:
        """Split a micro-batch by feed, filling the columns that no table uses with nulls."""
        return {
            stage.name: union_by_name(
                [
                    batch_df.where(col("feed") == stage.name),
                    empty_frame(self.spark, stage.schema),
                ]
            )
            for stage in self.vault.model.stages
        }
