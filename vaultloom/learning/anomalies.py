"""Detect days on which a user's traffic deviates from that user's baseline.

The volume baseline is the median and spread of the user's daily traffic on a log scale, which is
robust to outliers. The change baseline is the rate at which the user has a new device, a new IP
address or multiple addresses in a day. All estimates are shrunk toward those of users with the same
legal type, more strongly for users with less history, so every user can be scored from day one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    nullif,
    percentile_approx,
    sqrt,
    to_date,
    try_divide,
    var_pop,
    when,
)

from vaultloom.functions.hashing import normalize
from vaultloom.marts.customers import user_segments
from vaultloom.operators.frames import combine_summaries
from vaultloom.operators.keys import allow_skew_join
from vaultloom.session import materialize

SCORE_THRESHOLD = 3.5

# Sentinel value for an unknown IP address.
UNKNOWN_ADDRESS = "0.0.0.0"

_VOLUME_COLUMNS = {"download": "bytes_received", "upload": "bytes_sent"}
_CHANGE_COLUMNS = ("new_devices", "new_addresses", "extra_addresses")

# Prior weight of the peer group's spread and change rates, in equivalent days or records.
_PEER_WEIGHT = 10
_MIN_SPREAD = 0.25
_MIN_CHANGE_RATE = 0.002
_MIN_RESALE_ADDRESSES = 4
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def aggregate_daily_usage(traffic_df: DataFrame) -> DataFrame:
    """Aggregate record, counter failure, byte, device and address counts per user and day.

    `new_devices` and `new_addresses` count those first seen for the user on that day, and
    `extra_addresses` counts the day's distinct addresses beyond the first.
    """
    has_failed_counter = (col("bytes_sent") < 0) | (col("bytes_received") < 0)
    device_usage_df = materialize(
        traffic_df.where(isnotnull("user_id"))
        .groupBy(
            "user_id",
            to_date("event").alias("day"),
            normalize("device_id").alias("device"),
            nullif(normalize("device_ip_addr"), lit(UNKNOWN_ADDRESS)).alias("address"),
        )
        .agg(
            F.count("*").alias("record_count"),
            count_if(has_failed_counter).alias("failed_count"),
            *(
                F.sum(when(col(c) >= 0, col(c))).alias(c)
                for c in _VOLUME_COLUMNS.values()
            ),
        )
    )
    totals_df = device_usage_df.groupBy("user_id", "day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("record_count", "failed_count", *_VOLUME_COLUMNS.values())
        ),
        greatest(count_distinct("address") - 1, lit(0)).alias("extra_addresses"),
    )

    def count_first_seen(column: str, alias: str) -> DataFrame:
        non_null_df = device_usage_df.dropna(subset=column)
        first_seen_df = non_null_df.groupBy("user_id", column).agg(
            F.min("day").alias("day")
        )
        return first_seen_df.groupBy("user_id", "day").agg(F.count("*").alias(alias))

    summaries = [
        totals_df,
        count_first_seen("device", "new_devices"),
        count_first_seen("address", "new_addresses"),
    ]
    return combine_summaries(summaries, ["user_id", "day"]).fillna(
        0, list(_CHANGE_COLUMNS)
    )


def compute_usage_baselines(daily_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Compute each user's `_level` and `_spread` per volume signal, and counts per change type.

    `<change>_seen` and `records_seen` exclude `first_day`, on which everything is new, and
    include pseudo-counts from the peer group.
    """

    def sum_after_first_day(column: str) -> Column:
        return (F.sum(column) - min_by(column, "day")).alias(column)

    user_aggs = [F.count("*").alias("days"), F.min("day").alias("first_day")]
    user_aggs += map(sum_after_first_day, ("record_count", *_CHANGE_COLUMNS))
    peer_aggs = [
        try_divide(F.sum(c), F.sum("record_count")).alias(f"{c}_rate")
        for c in _CHANGE_COLUMNS
    ]
    for signal, column in _VOLUME_COLUMNS.items():
        quartiles = percentile_approx(log1p(column), [0.25, 0.5, 0.75])
        user_aggs.append(quartiles[1].alias(f"{signal}_level"))
        user_aggs.append(
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias(f"{signal}_spread")
        )
        pooled_spread = expr(
            f"try_divide(sum({signal}_spread * (days - 1)), sum(days - 1))"
        )
        peer_aggs.append(pooled_spread.alias(f"{signal}_peer_spread"))
        peer_aggs.append(avg(f"{signal}_level").alias(f"{signal}_peer_level"))
        peer_aggs.append(var_pop(f"{signal}_level").alias(f"{signal}_peer_variance"))
    user_stats_df = materialize(
        daily_df.groupBy("user_id")
        .agg(*user_aggs)
        .join(user_segments(master_df), "user_id", "left")
        .fillna("", ["legal_type"])
    )
    peer_stats_df = user_stats_df.groupBy("legal_type").agg(*peer_aggs)

    def smooth_count(change: str) -> Column:
        pseudo_count = _PEER_WEIGHT * greatest(f"{change}_rate", lit(_MIN_CHANGE_RATE))
        return (col(change) + pseudo_count).alias(f"{change}_seen")

    return user_stats_df.join(allow_skew_join(peer_stats_df), "legal_type").select(
        "user_id",
        "first_day",
        *(
            column
            for signal in _VOLUME_COLUMNS
            for column in _shrink_toward_peers(signal)
        ),
        (col("record_count") + _PEER_WEIGHT).alias("records_seen"),
        *map(smooth_count, _CHANGE_COLUMNS),
    )


def _shrink_toward_peers(signal: str) -> tuple[Column, Column]:
    """Return the precision-weighted user/peer level and a spread including its estimation error."""
    level, spread, peer_level, peer_spread, peer_variance = (
        col(f"{signal}_{name}")
        for name in ("level", "spread", "peer_level", "peer_spread", "peer_variance")
    )
    num_days = col("days")
    blended_spread = (spread * (num_days - 1) + peer_spread * _PEER_WEIGHT) / (
        num_days - 1 + _PEER_WEIGHT
    )
    variance = greatest(blended_spread, lit(_MIN_SPREAD)) ** 2
    user_weight = peer_variance / (peer_variance + variance / num_days)
    return (
        (peer_level + user_weight * (level - peer_level)).alias(f"{signal}_level"),
        sqrt(variance * (1 + user_weight / num_days)).alias(f"{signal}_spread"),
    )


def score_days(daily_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Add four anomaly scores to each day, each roughly a z-score on non-anomalous days."""

    def compute_excess_deviance(change: str) -> Column:
        """Return the Poisson deviance of a count above the user's leave-one-out rate, else 0."""
        count = col(change)
        record_count = col("record_count")
        in_baseline = (col("day") > col("first_day")).cast("int")
        rate = (col(f"{change}_seen") - in_baseline * count) / (
            col("records_seen") - in_baseline * record_count
        )
        deviance = 2 * (
            count * log(count / (rate * record_count)) - count + rate * record_count
        )
        return when(
            count > rate * record_count, greatest(deviance, lit(0.0))
        ).otherwise(0.0)

    # A new device usually comes with a new address, so take the maximum rather than the sum.
    novelty_score = sqrt(
        greatest(
            compute_excess_deviance("new_devices"),
            compute_excess_deviance("new_addresses"),
        )
    )
    volume_scores = (
        expr(f"(log1p({column}) - {signal}_level) / {signal}_spread AS {signal}_score")
        for signal, column in _VOLUME_COLUMNS.items()
    )
    return daily_df.join(baselines_df, "user_id").select(
        *daily_df.columns,
        *volume_scores,
        when(col("day") > col("first_day"), novelty_score)
        .otherwise(0.0)
        .alias("novelty_score"),
        sqrt(compute_excess_deviance("extra_addresses")).alias("sharing_score"),
    )


def flag_anomalous_days(
    scored_df: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Filter the output of `score_days` to anomalous days and add the most likely `reason`.

    - `broken_counter`: most records failed, or a normally busy line reported zero bytes in one
      direction across multiple records.
    - `hijacked_device`: a normally stable user appeared on a new device or address, or uploads
      spiked without a matching rise in downloads. The two signals are combined, so weaker ones
      can reach the threshold together.
    - `resale`: the line was used from many addresses, or downloads spiked.
    """
    download_score = col("download_score")
    upload_score = col("upload_score")
    has_zero_bytes = (least(*_VOLUME_COLUMNS.values()) == 0) & (col("record_count") > 1)
    is_counter_stuck = has_zero_bytes & (
        least(download_score, upload_score) <= -threshold
    )
    has_many_addresses = col("extra_addresses") + 1 >= _MIN_RESALE_ADDRESSES
    upload_spike_score = when(
        (upload_score > 0) & (download_score < upload_score / 2), upload_score
    ).otherwise(0.0)
    reason = (
        when(
            (col("failed_count") * 2 > col("record_count")) | is_counter_stuck,
            "broken_counter",
        )
        .when(has_many_addresses & (col("sharing_score") >= threshold), "resale")
        .when(
            hypot(upload_spike_score, "novelty_score") >= threshold, "hijacked_device"
        )
        .when(download_score >= threshold, "resale")
    )
    return scored_df.withColumn("reason", reason).where(isnotnull("reason"))


def detect_traffic_anomalies(traffic_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Compute each user's baseline from their full history, and flag days that deviate from it."""
    daily_df = materialize(aggregate_daily_usage(traffic_df))
    return flag_anomalous_days(
        score_days(daily_df, compute_usage_baselines(daily_df, master_df))
    )
