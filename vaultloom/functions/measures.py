"""Aggregate expressions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(38,2)"


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the `total` of monetary amounts as an exact decimal."""
    return total(amount).cast(MONEY_TOTAL_TYPE)
