"""Audits of the feeds and their typed tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    every,
    isnotnull,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
    year,
)

from vaultloom.functions.measures import total
from vaultloom.operators.frames import (
    literal_rows,
    one_row_each,
    session_of,
    side_by_side,
    stack,
    stack_labelled,
)
from vaultloom.operators.quantiles import exact_quantiles, value_counts
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.quality.checks import run_checks, violation, within
from vaultloom.quality.expectations import ods_suite
from vaultloom.session import checkpoint, map_concurrently
from vaultloom.sources.feeds import FEEDS, LANDED_AT, Feed, Inputs

OUTCOMES = ("unreadable", "undated", "too_early", "loaded")

# The delays, in calendar days, beyond which deliveries are counted.
LAG_DAYS = (3, 30, 365)


def ods_checks(tables: Inputs, inputs: Inputs, only: str | None = None) -> DataFrame:
    """Run the suite of each ODS table, or `only` its checks of one kind.

    A table is expected to have all rows of its raw input that are sound and not too early.
    """

    def report(feed: str) -> DataFrame:
        loadable = FEEDS[feed].sound(inputs[feed], WAREHOUSE_YEARS)
        expected = loadable.count() if only in (None, "row_count") else 0
        suite = [
            check for check in ods_suite(feed, expected) if only in (None, check.name)
        ]
        return run_checks(tables[feed].drop("year"), suite)

    reports = zip(tables, map_concurrently(session_of(tables), report, tables))
    return stack_labelled("table_name", {f"ods_{feed}": rows for feed, rows in reports})


def delivery_lag(inputs: Inputs) -> DataFrame:
    """How late each feed's sound rows arrive, by the year they belong to.

    `missed_rows` came after the year's scheduled load, so they are in the warehouse only if that
    year was reloaded at `complete_at` or later.
    """

    def deliveries(feed: Feed) -> DataFrame:
        rows = feed.sound(inputs[feed.name], WAREHOUSE_YEARS, keep=[LANDED_AT])
        days = datediff(LANDED_AT, feed.typed_row_date)
        return rows.select("year", LANDED_AT, days.alias("days"))

    return (
        stack_labelled("feed", {name: deliveries(FEEDS[name]) for name in inputs})
        .groupBy("feed", "year")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("days") > days).alias(f"over_{days}_days")
                for days in LAG_DAYS
            ),
            count_if(year(LANDED_AT) > col("year")).alias("missed_rows"),
            F.max(LANDED_AT).alias("complete_at"),
        )
    )


def with_outcome(feed: str, raw: DataFrame) -> DataFrame:
    """The raw rows with the first of `OUTCOMES` that the warehouse load would give each."""
    source = FEEDS[feed]
    outcome = (
        when(~source.is_readable(), "unreadable")
        .when(isnull(source.row_date), "undated")
        .when(source.apparent_year() < WAREHOUSE_YEARS[0], "too_early")
        .otherwise("loaded")
    )
    return raw.withColumn("outcome", outcome)


def rows_not_loaded(feed: str, raw: DataFrame) -> DataFrame:
    """The raw rows that never reach the warehouse, with the reason as `outcome`."""
    return with_outcome(feed, raw).where(col("outcome") != "loaded")


def row_accounting(inputs: Inputs) -> DataFrame:
    """For each feed and outcome, its raw rows with and without repeated deliveries."""

    def account(feed: str, raw: DataFrame) -> DataFrame:
        content = [name for name in raw.columns if name != LANDED_AT]
        distinct = with_outcome(
            feed, raw.groupBy(*content).agg(count("*").alias("copies"))
        )
        copies = {
            name: when(col("outcome") == name, col("copies")) for name in OUTCOMES
        }
        return distinct.agg(
            one_row_each(
                {
                    "outcome": name,
                    "row_count": total(rows),
                    "distinct_rows": count(rows),
                }
                for name, rows in copies.items()
            )
        )

    return stack_labelled(
        "feed", {feed: account(feed, raw) for feed, raw in inputs.items()}
    )


def column_profile(table: DataFrame, distinct_limits: Mapping[str, int]) -> DataFrame:
    """The not-null and exact distinct-count checks for every column, in one scan."""
    counts = table.agg(
        one_row_each(
            {
                "column_name": name,
                "row_count": count("*"),
                "null_count": count_if(isnull(name)),
                "distinct_count": count_distinct(name),
                "limit": lit(distinct_limits.get(name)).cast("bigint"),
            }
            for name in table.columns
        )
    )
    return counts.select(
        "column_name",
        "row_count",
        "null_count",
        (col("null_count") == 0).alias("not_null_ok"),
        "distinct_count",
        within(col("distinct_count"), 1, col("limit")).alias("distinct_ok"),
    )


def code_report(
    tables: Inputs, columns: Mapping[str, tuple[str, Collection[str]]]
) -> DataFrame:
    """Each code that occurs or is listed, for columns given with their table and listed codes."""
    found = {
        name: tables[table]
        .groupBy(col(name).alias("code"))
        .count()
        .where("code IS NOT NULL")
        for name, (table, _) in columns.items()
    }
    listed = (
        {"column_name": name, "code": code, "listed": True}
        for name, (_, codes) in columns.items()
        for code in codes
    )
    rows = total("count")
    unlisted = count("listed") == 0
    status = (
        when(unlisted, "unexpected").when(rows == 0, "missing").otherwise("expected")
    )
    codes = checkpoint(
        stack(
            [
                stack_labelled("column_name", found),
                literal_rows(session_of(tables), listed),
            ]
        )
        .groupBy("column_name", "code")
        .agg(rows.alias("row_count"), status.alias("status"))
    )
    verdicts = codes.groupBy("column_name").agg(
        every(col("status") == "expected").alias("success")
    )
    # One row per declared column, whatever the size of the tables.
    return codes.join(broadcast(verdicts), "column_name")


def rows_outside(table: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """The rows whose time lies outside the inclusive bounds, with the side as `violation`."""
    side = violation(col(column), low, high, as_times=True)
    return table.withColumn("violation", side).where(isnotnull("violation"))


def yearly_amount_checks(tables: Inputs, low: float, high: float) -> DataFrame:
    """Whether each feed's mean and exact median `sum` lie within the bounds, year by year."""
    keys = ["feed", "year"]
    amounts = {feed: rows.select("year", "sum") for feed, rows in tables.items()}
    counts = value_counts(stack_labelled("feed", amounts), keys, "sum")
    values = total(when(isnotnull("sum"), col("occurrences")))
    amount = F.sum(col("sum") * col("occurrences")).cast("double")
    means = counts.groupBy(*keys).agg(
        values.alias("value_count"), try_divide(amount, values).alias("mean_sum")
    )
    medians = exact_quantiles(counts, keys, "sum", {"median_sum": 0.5})
    verdicts = {
        "mean_ok": within(col("mean_sum"), low, high),
        "median_ok": within(col("median_sum"), low, high),
    }
    return side_by_side([means, medians], keys).withColumns(verdicts)


def unknown_users(feeds: Inputs, master: DataFrame) -> DataFrame:
    """The users of the typed feeds who have no master record, and where and when they occur."""
    days = {
        feed: rows.select("user_id", to_date(FEEDS[feed].typed_row_date).alias("day"))
        for feed, rows in feeds.items()
    }
    users = (
        stack_labelled("feed", days)
        .where(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *(count_if(col("feed") == feed).alias(f"{feed}_rows") for feed in feeds),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    return users.join(master.select(col("id").alias("user_id")), "user_id", "left_anti")
