"""The warehouse's operational data store (ODS): strictly typed input tables, partitioned by year.

Rows with any unparseable value are not loaded. They are written unchanged to the feed's quarantine.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from vaultloom.functions.parsing import truncate_to_seconds
from vaultloom.functions.years import Years, timestamp_literal, year_in
from vaultloom.operators.frames import conform_to_schema
from vaultloom.plans.layouts import ODS_COLUMNS, WAREHOUSE_YEARS
from vaultloom.session import map_concurrently, configure_session, run_concurrently
from vaultloom.sources.feeds import FEEDS, LANDED_AT, Inputs
from vaultloom.storage.folders import read_json_sidecar, write_json_sidecar
from vaultloom.storage.year_table import YearPartitionedTable

# The quarantine partition for rows that no yearly run would pick up.
UNKNOWN_YEAR = 0


def get_ods_schema(feed: str) -> str:
    """Return the DDL schema of a feed's ODS table."""
    return f"{ODS_COLUMNS[feed]}, year int"


def build_ods_rows(
    feed: str, raw_df: DataFrame, years: Years = WAREHOUSE_YEARS
) -> DataFrame:
    """Return a feed's valid rows for `years`, cast to the ODS schema."""
    valid_df = FEEDS[feed].sound(raw_df, years)
    if "event" in valid_df.columns:
        valid_df = valid_df.withColumn("event", truncate_to_seconds("event"))
    return conform_to_schema(valid_df, get_ods_schema(feed))


def build_ods_inputs(inputs: Inputs, years: Years = WAREHOUSE_YEARS) -> Inputs:
    """Apply `build_ods_rows` to each input, for consumers that do not need the result persisted."""
    return {
        feed: build_ods_rows(feed, raw_df, years) for feed, raw_df in inputs.items()
    }


def get_rejected_rows(
    feed: str, raw_df: DataFrame, years: Years, is_recent: Column | None = None
) -> DataFrame:
    """Return a feed's unparseable rows for `years` and for `UNKNOWN_YEAR`.

    If `is_recent` is given, only the `UNKNOWN_YEAR` rows that match it are included.
    """
    feed_spec = FEEDS[feed]
    candidates_df = (
        raw_df
        if is_recent is None
        else raw_df.where(feed_spec.may_be_in_years(years) | is_recent)
    )
    rejected_df = candidates_df.where(~feed_spec.is_readable()).withColumn(
        "year", feed_spec.year()
    )
    is_loadable_year = year_in("year", {*WAREHOUSE_YEARS, *years})
    quarantine_df = rejected_df.withColumn(
        "year", when(is_loadable_year, col("year")).otherwise(UNKNOWN_YEAR)
    )
    is_recent_unknown_year = (col("year") == UNKNOWN_YEAR) & (
        True if is_recent is None else is_recent
    )
    return quarantine_df.where(year_in("year", years) | is_recent_unknown_year)


class Ods:
    """The five ODS tables and their quarantine tables, stored under `root`.

    If `schema` is given, the ODS tables are registered in that catalog schema.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.root = root
        self.schema = schema

    def table(self, feed: str) -> YearPartitionedTable:
        """Return the `ods_<feed>` table."""
        table_name = self.schema and f"{self.schema}.ods_{feed}"
        return YearPartitionedTable(
            self.spark, f"{self.root}/ods_{feed}", get_ods_schema(feed), table_name
        )

    def quarantine(self, feed: str) -> YearPartitionedTable:
        """Return the table of a feed's unparseable rows, partitioned by year or `UNKNOWN_YEAR`."""
        path = f"{self.root}/quarantine/{feed}"
        return YearPartitionedTable(self.spark, path, f"{FEEDS[feed].schema}, year int")

    def read(self, feed: str, years: Years | None = None) -> DataFrame:
        """Read a feed's ODS table, optionally filtered to `years`."""
        return self.table(feed).read(years)

    def reload(self, inputs: Inputs, years: Years = WAREHOUSE_YEARS) -> None:
        """Idempotently overwrite the `years` partitions of each input's table and quarantine."""
        table_tasks = [
            partial(self.reload_table, feed, raw_df, years)
            for feed, raw_df in inputs.items()
        ]
        quarantine_tasks = [
            partial(self.reload_quarantine, feed, raw_df, years)
            for feed, raw_df in inputs.items()
            if FEEDS[feed].formats
        ]
        run_concurrently(self.spark, table_tasks + quarantine_tasks)

    def reload_table(
        self, feed: str, raw_df: DataFrame, years: Years = WAREHOUSE_YEARS
    ) -> None:
        """Overwrite the `years` partitions of one feed's table."""
        self.table(feed).replace(build_ods_rows(feed, raw_df, years), years)

    def reload_quarantine(
        self, feed: str, raw_df: DataFrame, years: Years = WAREHOUSE_YEARS
    ) -> None:
        """Overwrite the `years` partitions of one feed's quarantine and refresh `UNKNOWN_YEAR`.

        A row without a year can appear anywhere in the feed, so a sidecar file records a
        landing-time watermark and the number of rows scanned up to it. Those rows are rescanned
        only if their count has changed, or on a full reload, which reads them anyway.
        """
        quarantine = self.quarantine(feed)
        landed_at = col(LANDED_AT)
        sidecar_path = f"{quarantine.path}/_notes/examined.json"
        previous_count, watermark = read_json_sidecar(self.spark, sidecar_path) or (
            0,
            None,
        )
        is_recent = (
            lit(True)
            if watermark is None
            else landed_at > timestamp_micros(lit(watermark))
        )
        new_count, new_watermark = (
            raw_df.where(is_recent)
            .agg(count("*"), F.max(unix_micros(landed_at)))
            .first()
        )
        total_count = new_count if watermark is None else raw_df.count()
        if (
            watermark is None
            or total_count != previous_count + new_count
            or set(WAREHOUSE_YEARS) <= set(years)
        ):
            rejected_df = get_rejected_rows(feed, raw_df, years)
        else:
            existing_df = quarantine.read([UNKNOWN_YEAR]).where(~is_recent)
            rejected_df = get_rejected_rows(feed, raw_df, years, is_recent).unionByName(
                existing_df
            )
        # Clear the watermark first so that a retry after an interrupted write does a full scan.
        write_json_sidecar(self.spark, sidecar_path, None)
        # Rejected rows are sparse; without a shuffle, every task would write tiny files.
        quarantine.replace(
            rejected_df.hint("rebalance", "year"), {UNKNOWN_YEAR, *years}
        )
        write_json_sidecar(
            self.spark,
            sidecar_path,
            (total_count, watermark if new_watermark is None else new_watermark),
        )

    def reload_late_years(
        self, inputs: Inputs, since: datetime
    ) -> dict[str, list[int]]:
        """Reload the years with valid rows landed at or after `since`, and return them per feed."""

        def reload_feed(feed: str) -> list[int]:
            late_df = build_ods_rows(
                feed, inputs[feed].where(col(LANDED_AT) >= timestamp_literal(since))
            )
            years = sorted(
                row.year for row in late_df.select("year").distinct().collect()
            )
            if years:
                self.reload({feed: inputs[feed]}, years)
            return years

        return dict(zip(inputs, map_concurrently(self.spark, reload_feed, inputs)))

    def delete_year(self, feed: str, year: int) -> None:
        """Delete one year's partition from a feed's table without rewriting other partitions."""
        self.table(feed).delete(year)
