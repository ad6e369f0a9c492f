"""User balance and receivables reports.

Window functions run over per-period or per-day aggregates, never over individual payments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    trim,
    when,
)

from vaultloom.functions.measures import MONEY_TOTAL_TYPE, sum_money, total
from vaultloom.operators.frames import union_by_name

MONTH_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"

# Aging buckets for unpaid charges, in whole days. Both bounds are inclusive.
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_90": (31, 90),
    "days_91_365": (91, 365),
    "days_over_365": (366, 2**31 - 1),
}


def ledger_entries(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Union typed charges and payments into one ledger, with the amount in `billed` or `paid`."""
    common_cols = "user_id", "billing_period"
    return union_by_name(
        [
            charges.select(
                *common_cols, col("created_at").alias("day"), col("sum").alias("billed")
            ),
            payments.select(
                *common_cols, col("pay_date").alias("day"), col("sum").alias("paid")
            ),
        ]
    )


def user_balances(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Return charges, payments and the running balance owed per user and valid billing month."""
    period_totals = (
        ledger_entries(charges, payments)
        .withColumn("billing_period", trim("billing_period"))
        .where(isnotnull("user_id") & col("billing_period").rlike(MONTH_PATTERN))
        .groupBy("user_id", "billing_period")
        .agg(sum_money("billed").alias("billed"), sum_money("paid").alias("paid"))
    )
    running_window = Window.partitionBy("user_id").orderBy("billing_period")
    balance = F.sum(col("billed") - col("paid")).over(running_window)
    return period_totals.withColumn("balance", balance.cast(MONEY_TOTAL_TYPE))


def receivables_aging(
    charges: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each user's unpaid charges by aging bucket, applying credit to the oldest first.

    Credit is payments net of refunds, plus negative billing adjustments, floored at zero.
    """
    billed = col("billed")
    daily_totals = (
        ledger_entries(charges, payments)
        .where(isnotnull("user_id") & (col("day") <= as_of))
        .groupBy("user_id", "day")
        .agg(
            total(when(billed > 0, billed)).alias("charged"),
            total(when(billed < 0, -billed).otherwise(col("paid"))).alias("credited"),
        )
    )
    user_window = Window.partitionBy("user_id")
    credit = greatest(F.sum("credited").over(user_window), lit(0))
    outstanding = F.sum("charged").over(user_window.orderBy("day")) - credit
    unpaid_days = daily_totals.withColumn("open", least("charged", outstanding)).where(
        "open > 0"
    )
    age_days = datediff(lit(as_of), "day")
    return unpaid_days.groupBy("user_id").agg(
        sum_money("open").alias("unpaid"),
        *(
            sum_money(when(age_days.between(*bounds), col("open"))).alias(name)
            for name, bounds in AGE_BANDS.items()
        ),
        F.min("day").alias("oldest_unpaid"),
    )
