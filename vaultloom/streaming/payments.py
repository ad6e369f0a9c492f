"""Streaming jobs for payments."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from vaultloom.functions.hashing import normalize
from vaultloom.marts.finance import MONTH_PATTERN, ledger_entries
from vaultloom.operators.frames import evaluate_once
from vaultloom.operators.keys import broadcast_if_small
from vaultloom.plans.layouts import ODS_COLUMNS
from vaultloom.quality.checks import bounds_violation
from vaultloom.quality.expectations import PAY_DATE_BOUNDS, PAY_DOC_TYPES
from vaultloom.session import checkpoint_with_metrics
from vaultloom.sources.feeds import BILLING, LANDED_AT, PAYMENT, Inputs, deduplicate_raw
from vaultloom.storage.append_table import AppendTable
from vaultloom.streaming.base import StreamJob, UpsertSink, batch_label

# Inclusive window, in days around the bill date, within which a payment matches a bill.
DAYS_BEFORE_BILL = 31
DAYS_AFTER_BILL = 45

_BILLING_PERIOD_KEYS = ["user_id", "billing_period"]
_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


class PaymentDedupStream(StreamJob):
    """Deduplicates and stores valid payments, no matter how far apart duplicates arrive.

    Each payment is identified by a SHA-256 fingerprint of its raw values, which is stored with it,
    so the table itself serves as the deduplication state. Duplicates share a payment date, so a
    batch scans only the fingerprint column, and only in the month partitions of its own payments.
    """

    feeds = ("payment",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{ODS_COLUMNS['payment']}, fingerprint binary, month int"
        self.payments = AppendTable(
            spark, f"{root}/payments", schema, partition_by=["month"]
        )
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine/payments", PAYMENT.schema
        )

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        return {
            "payment_dedup": streams["payment"].writeStream.foreachBatch(self.ingest)
        }

    def ingest(self, raw_df: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch's invalid rows and append its new valid payments."""
        label = batch_label(batch_id)
        self.quarantine.append(raw_df.where(~PAYMENT.is_sound()), label)
        deduped_df = deduplicate_raw(raw_df)
        fingerprint = unhex(
            sha2(to_json(struct(*deduped_df.columns), _KEEP_NULLS_JSON_OPTIONS), 256)
        )
        hashed_df = evaluate_once(
            deduped_df.withColumn("fingerprint", fingerprint), ["fingerprint"]
        )
        month = col("year") * 100 + F.month("pay_date")
        valid_df, metrics = checkpoint_with_metrics(
            PAYMENT.sound(hashed_df, keep=["fingerprint"]).withColumn("month", month),
            rows=count("*"),
            months=collect_set("month"),
        )
        batch_keys_df = broadcast_if_small(
            valid_df.select("fingerprint"), metrics["rows"]
        )
        existing_keys_df = self.fingerprints(metrics["months"]).join(
            batch_keys_df, "fingerprint", "left_semi"
        )
        self.payments.append(
            valid_df.join(existing_keys_df, "fingerprint", "left_anti"), label
        )
        self.payments.limit_folders()
        self.quarantine.limit_folders()

    def fingerprints(self, months: Collection[int]) -> DataFrame:
        """Return the fingerprints of the stored payments in the given months (YYYYMM)."""
        return (
            self.payments.read().where(col("month").isin(*months)).select("fingerprint")
        )

    def read(self) -> DataFrame:
        return self.payments.read().drop("fingerprint", "month")


class PaymentQualityStream(StreamJob):
    """Maintains a payment data quality report by arrival date. Failures are only counted."""

    feeds = ("payment",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = """landed_on date, row_count bigint, unsound_count bigint, null_user_count bigint,
            bad_type_count bigint, out_of_range_count bigint, failed_count bigint,
            success boolean"""
        self.report = UpsertSink(
            spark, f"{root}/payment_quality", schema, ["landed_on"]
        )

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        pay_date = PAYMENT.value("pay_date")
        failure_conditions = {
            "unsound": ~PAYMENT.is_sound(),
            "null_user": isnull("user_id"),
            "bad_type": ~col("pay_doc_type").isin(*PAY_DOC_TYPES),
            "out_of_range": bounds_violation(
                pay_date, *PAY_DATE_BOUNDS, as_times=True
            ).isNotNull(),
        }
        failure_conditions["failed"] = greatest(*failure_conditions.values())
        daily_report_df = (
            streams["payment"]
            .groupBy(to_date(LANDED_AT).alias("landed_on"))
            .agg(
                count("*").alias("row_count"),
                *(
                    count_if(condition).alias(f"{name}_count")
                    for name, condition in failure_conditions.items()
                ),
            )
            .withColumn("success", col("failed_count") == 0)
        )
        return {"payment_quality": self.report.writer(daily_report_df)}

    def read(self) -> DataFrame:
        return self.report.read()


def aggregate_daily_totals(ledger_df: DataFrame) -> DataFrame:
    """Sum ledger entries, or partial totals of them, by user, billing period and day."""
    aggregates = (
        F.sum(name).alias(name) for name in ("billed", "payment_count", "paid")
    )
    return ledger_df.groupBy(*_BILLING_PERIOD_KEYS, "day").agg(*aggregates)


def match_bills(daily_totals_df: DataFrame) -> DataFrame:
    """Match each billed day to its user's payments for that period within the matching window.

    Expects the output of `aggregate_daily_totals`.
    """
    payment_window = (
        Window.partitionBy(*_BILLING_PERIOD_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(-DAYS_BEFORE_BILL, DAYS_AFTER_BILL)
    )
    payment_totals = {
        "payment_count": F.sum("payment_count").over(payment_window),
        "paid": coalesce(F.sum("paid").over(payment_window), lit(0)),
    }
    return (
        daily_totals_df.withColumns(payment_totals)
        .where(isnotnull("billed"))
        .withColumnRenamed("day", "billed_on")
        .withColumn("settled", col("paid") >= col("billed"))
    )


class BillMatchStream(StreamJob):
    """Maintains every bill with its matching payments, regardless of arrival order.

    A stream-stream join would keep every row in state indefinitely and produce all pairs within a
    billing period. This job is stateless instead: each batch appends its daily totals to a ledger,
    from which the bills of the affected periods are recomputed. The ledger is partitioned by
    period, so other periods are pruned.
    """

    feeds = ("billing", "payment")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        key_fields = "user_id bigint, billing_period string"
        total_fields = "billed decimal(38,2), payment_count bigint, paid decimal(38,2)"
        ledger_schema = f"{key_fields}, day date, {total_fields}, month string"
        self.ledger = AppendTable(
            spark, f"{root}/daily_ledger", ledger_schema, partition_by=["month"]
        )
        bill_schema = f"{key_fields}, billed_on date, {total_fields}, settled boolean"
        self.bills = UpsertSink(
            spark, f"{root}/bills", bill_schema, [*_BILLING_PERIOD_KEYS, "billed_on"]
        )

    def writers(self, streams: Inputs) -> Mapping[str, DataStreamWriter]:
        entries_df = (
            ledger_entries(
                BILLING.sound(streams["billing"]), PAYMENT.sound(streams["payment"])
            )
            .withColumn("billing_period", normalize("billing_period"))
            .dropna(subset=_BILLING_PERIOD_KEYS)
            .dropna(how="all", subset=["billed", "paid"])
            .withColumn("payment_count", isnotnull("paid").cast("int"))
        )
        return {"bill_match": entries_df.writeStream.foreachBatch(self.rematch)}

    def rematch(self, entries_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger, then upsert the bills of the affected periods."""
        # Billing periods are free text, so values that are not a month share one partition.
        period = col("billing_period")
        month = when(period.rlike(MONTH_PATTERN), period).otherwise("other")
        totals_df, metrics = checkpoint_with_metrics(
            aggregate_daily_totals(entries_df).withColumn("month", month),
            months=collect_set("month"),
        )
        self.ledger.append(totals_df, batch_label(batch_id))
        affected_df = self.entries(metrics["months"]).join(
            totals_df.select(*_BILLING_PERIOD_KEYS), _BILLING_PERIOD_KEYS, "left_semi"
        )
        # A user's period has at most one row per day and batch, so repartition up front and let
        # the aggregation and the window share one shuffle.
        self.bills.merge(
            match_bills(
                aggregate_daily_totals(affected_df.repartition(*_BILLING_PERIOD_KEYS))
            ),
            batch_id,
        )
        self.ledger.limit_folders()

    def entries(self, months: Collection[str]) -> DataFrame:
        """Return the ledger rows in the given month partitions."""
        return self.ledger.read().where(col("month").isin(*months))

    def read(self) -> DataFrame:
        return self.bills.read()
