"""Streaming jobs for traffic usage records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from vaultloom.functions.hashing import normalize
from vaultloom.functions.measures import total
from vaultloom.jobs.lake import (
    USER_TRAFFIC_MART,
    Lake,
    build_lake_rows,
    bytes_received_aggregates,
)
from vaultloom.marts.histories import device_addresses
from vaultloom.plans.layouts import LAKE_YEARS
from vaultloom.sources.feeds import LANDED_AT, TRAFFIC, Inputs
from vaultloom.streaming.base import StreamJob, UpsertSink, file_writer

LATENESS_THRESHOLD = timedelta(hours=72)


class LakeTrafficStream(StreamJob):
    """Appends each record to its year partition of the lake's traffic table, exactly once.

    The stream owns that table, so the yearly lake job must use a different `root`.
    """

    feeds = ("traffic",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = Lake(spark, root).tables["ods_traffic"]
        self.quarantine_path = f"{root}/quarantine/traffic"

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        raw_df = streams["traffic"]
        typed_df = build_lake_rows("traffic", raw_df, LAKE_YEARS)
        invalid_time_df = raw_df.where(~TRAFFIC.is_sound())
        return {
            "lake_traffic": file_writer(typed_df, self.table.path).partitionBy("year"),
            "traffic_quarantine": file_writer(invalid_time_df, self.quarantine_path),
        }

    def read(self) -> DataFrame:
        return self.table.read()


class UserTrafficStream(StreamJob):
    """Incrementally updates the per-user traffic mart."""

    feeds = ("traffic",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = """year int, user_id bigint, record_count bigint, max_received bigint,
            min_received bigint, avg_received double"""
        self.mart = UpsertSink(
            spark, f"{root}/{USER_TRAFFIC_MART}", schema, ["year", "user_id"]
        )

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        user_traffic_df = (
            build_lake_rows("traffic", streams["traffic"], LAKE_YEARS)
            .groupBy("year", "user_id")
            .agg(count("*").alias("record_count"), *bytes_received_aggregates())
        )
        return {"user_traffic": self.mart.writer(user_traffic_df)}

    def read(self) -> DataFrame:
        return self.mart.read()


class CurrentAddressStream(StreamJob):
    """Tracks the latest IP address per user and device by event time, not arrival time."""

    feeds = ("traffic",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = """user_id bigint, device_id string, device_ip_addr string, first_seen timestamp,
            last_seen timestamp"""
        self.devices = UpsertSink(
            spark, f"{root}/device_current", schema, ["user_id", "device_id"]
        )

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        latest_record = F.max(struct("event", "device_ip_addr"))
        current_address_df = (
            device_addresses(TRAFFIC.sound(streams["traffic"]))
            .groupBy("user_id", "device_id")
            .agg(
                latest_record["device_ip_addr"].alias("device_ip_addr"),
                F.min("event").alias("first_seen"),
                latest_record["event"].alias("last_seen"),
            )
        )
        return {"device_current": self.devices.writer(current_address_df)}

    def read(self) -> DataFrame:
        return self.devices.read()


class DeviceDailyStream(StreamJob):
    """Maintains daily totals per device and routes late records to a separate output.

    A record is late if it arrives more than `LATENESS_THRESHOLD` after its event time. This uses
    each row's own arrival time, so micro-batch boundaries cannot affect the result.
    """

    feeds = ("traffic",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = """event_day date, device_id string, record_count bigint, bytes_sent bigint,
            bytes_received bigint, late_count bigint"""
        self.totals = UpsertSink(
            spark, f"{root}/device_daily", schema, ["event_day", "device_id"]
        )
        self.late_path = f"{root}/late_traffic"

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        valid_df = TRAFFIC.sound(streams["traffic"], keep=[LANDED_AT])
        is_late = col(LANDED_AT) > col("event") + lit(LATENESS_THRESHOLD)
        daily_totals_df = valid_df.groupBy(
            to_date("event").alias("event_day"),
            normalize("device_id").alias("device_id"),
        ).agg(
            count_if(~is_late).alias("record_count"),
            total(when(~is_late, col("bytes_sent"))).alias("bytes_sent"),
            total(when(~is_late, col("bytes_received"))).alias("bytes_received"),
            count_if(is_late).alias("late_count"),
        )
        return {
            "device_daily": self.totals.writer(daily_totals_df),
            "late_traffic": file_writer(valid_df.where(is_late), self.late_path),
        }

    def read(self) -> DataFrame:
        return self.totals.read()
