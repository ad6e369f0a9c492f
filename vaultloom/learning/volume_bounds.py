"""Row-count bounds derived from each feed's recent trend instead of fixed thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    month,
    regr_slope,
    sqrt,
    transform,
    trunc,
    year,
)

from vaultloom.operators.frames import union_with_label
from vaultloom.sources.feeds import FEEDS, Inputs

HISTORY_MONTHS = 12
STANDARD_ERRORS = 3


def count_rows_by_month(feeds: Inputs, since: Column) -> DataFrame:
    """Count each feed's rows per month from `since` to its latest month, filling gaps with zero."""
    month_dfs = {
        feed: df.select(trunc(FEEDS[feed].typed_row_date, "month").alias("month"))
        for feed, df in feeds.items()
    }
    counts_df = union_with_label("feed", month_dfs).groupBy("feed", "month").count()
    feed_window = Window.partitionBy("feed").orderBy("month")
    gap_start = add_months(lag("month").over(feed_window), 1)
    return (
        counts_df.where(col("month") >= since)
        .withColumn("gap_start", coalesce(gap_start, since))
        .withColumn(
            "month_start", expr("explode(sequence(gap_start, month, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "feed", "month_start", "if(month_start = month, count, 0) AS row_count"
        )
    )


def check_volume_trends(feeds: Inputs, first_month: date) -> DataFrame:
    """Check each month's row count against a linear trend fitted to the preceding months."""
    history_window = (
        Window.partitionBy("feed")
        .orderBy("month_start")
        .rowsBetween(-HISTORY_MONTHS, -1)
    )
    month_index = year("month_start") * 12 + month("month_start")
    midpoint = (HISTORY_MONTHS - 1) / 2

    def predict_count(position: Column | int) -> Column:
        return col("mean") + col("slope") * (position - midpoint)

    squared_residuals = transform(
        "earlier", lambda count, position: (count - predict_count(position)) ** 2
    )
    variance = aggregate(squared_residuals, lit(0.0), lambda acc, x: acc + x) / (
        HISTORY_MONTHS - 2
    )
    expected = F.round(predict_count(HISTORY_MONTHS), 4).alias("expected")
    margin = F.round(STANDARD_ERRORS * sqrt(variance), 4).alias("margin")
    # Row counts are integers, so always allow a rounding tolerance of 0.5.
    excess = F.round(F.abs(col("row_count") - col("expected")) - col("margin"), 4)
    return (
        count_rows_by_month(feeds, add_months(lit(first_month), -HISTORY_MONTHS))
        .withColumns(
            {
                "earlier": collect_list("row_count").over(history_window),
                "mean": avg("row_count").over(history_window),
                "slope": regr_slope("row_count", month_index).over(history_window),
            }
        )
        .where(col("month_start") >= first_month)
        .select("feed", "month_start", "row_count", expected, margin)
        .withColumn("success", excess <= 0.5)
    )
