"""Usage reports.

Traffic is the largest feed and one customer can hold much of it. So each report first totals it
per user and slot of time, which the map tasks do in part, and orders or joins only the totals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    last,
    lit,
    month,
    row_number,
    struct,
    to_date,
    unix_micros,
    year,
)

from vaultloom.functions.hashing import normalize
from vaultloom.functions.measures import total
from vaultloom.marts.customers import user_segments
from vaultloom.operators.frames import union_by_name

SESSION_GAP = timedelta(minutes=30)

# The grains of the rollup, by how many of its columns are totalled over.
ROLLUP_GRAINS = ("device", "month", "year", "total")


def _volume_aggregates(records: Column | str) -> list[Column]:
    return [
        total(records).alias("record_count"),
        total("bytes_sent").alias("bytes_sent"),
        total("bytes_received").alias("bytes_received"),
    ]


def traffic_rollup(traffic: DataFrame) -> DataFrame:
    """Volume and exact distinct users by month and device, with subtotals up to all time."""
    levels = ["year", "month", "device_id"]
    records = traffic.withColumns(
        {"month": month("event"), "device_id": normalize("device_id")}
    )
    per_user = records.groupBy(*levels, "user_id").agg(*_volume_aggregates(lit(1)))
    depths = range(len(levels) + 1)
    per_grain_and_user = per_user.groupingSets(
        [["user_id", *levels[:depth]] for depth in depths], "user_id", *levels
    ).agg(
        bit_count(grouping_id()).alias("totalled"), *_volume_aggregates("record_count")
    )
    record_count, *volumes = _volume_aggregates("record_count")
    grain = get(lit(list(ROLLUP_GRAINS)), "totalled").alias("grain")
    return per_grain_and_user.groupBy(grain, *levels).agg(
        record_count, count("user_id").alias("user_count"), *volumes
    )


def top_users(traffic: DataFrame, master: DataFrame, places: int = 10) -> DataFrame:
    """The heaviest users of each district and year, with their share of its traffic."""
    sent, received = (
        greatest(name, lit(0)) for name in ("bytes_sent", "bytes_received")
    )
    users = (
        traffic.where(isnotnull("user_id"))
        .groupBy("year", "user_id")
        .agg(F.sum(sent + received).alias("total_bytes"))
        .where("total_bytes > 0")
        .join(user_segments(master), "user_id", "left")
        .select(struct("year", "district").alias("area"), "user_id", "total_bytes")
    )
    # With only the rank in this window, each map task keeps just its own leaders.
    ranking = Window.partitionBy("area").orderBy(desc("total_bytes"), "user_id")
    ranked = users.withColumn("place", row_number().over(ranking))
    leaders = ranked.where(col("place") <= places)
    area_bytes = F.sum(col("total_bytes").cast("decimal(38,0)")).cast("double")
    areas = users.groupBy("area").agg(area_bytes.alias("area_bytes"))
    share = (col("total_bytes") / col("area_bytes")).alias("share")
    return leaders.join(areas, "area").select(
        "area.*", "place", "user_id", "total_bytes", share
    )


def traffic_by_tariff(traffic: DataFrame, charges: DataFrame) -> DataFrame:
    """Traffic per year and the tariff that its user had last been billed on that day.

    The as-of lookup is a forward fill over one row per user and day, not a join.
    """
    tariffs = charges.select(
        "user_id", col("created_at").alias("day"), normalize("tariff").alias("tariff")
    )
    usage = traffic.groupBy("user_id", to_date("event").alias("day")).agg(
        count("*").alias("records"), F.sum("bytes_received").alias("bytes_received")
    )
    # A day's tariffs come in rising order before its usage, so the greatest is carried forward.
    history = Window.partitionBy("user_id").orderBy("day", asc_nulls_last("tariff"))
    in_force = last("tariff", ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([tariffs.dropna().distinct(), usage])
        .withColumn("tariff", in_force)
        .where(isnotnull("records"))
        .groupBy(year("day").alias("year"), "tariff")
        .agg(
            total("records").alias("record_count"),
            count_distinct("user_id").alias("user_count"),
            total("bytes_received").alias("bytes_received"),
        )
    )


def traffic_sessions(traffic: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each user's sessions, which end when more than `gap` passes without a record.

    Records in one slot of length `gap` always share a session, so only slots need ordering, and
    the calendar bounds how many of those a user can have.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slots = (
        traffic.where(isnotnull("user_id"))
        .groupBy("user_id", expr(f"unix_micros(event) div {gap_micros}").alias("slot"))
        .agg(
            F.min("event").alias("first"),
            F.max("event").alias("last"),
            *_volume_aggregates(lit(1)),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    silence = unix_micros("first") - unix_micros(lag("last").over(in_order))
    sessions_so_far = count_if("after_gap").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        slots.withColumn("after_gap", silence > gap_micros)
        .withColumn("session", sessions_so_far)
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            *_volume_aggregates("record_count"),
        )
        .drop("session")
    )
