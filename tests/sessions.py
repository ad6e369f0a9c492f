"""Test sessions with isolated config and temp views that share one SparkContext."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vaultloom.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, configure_session


def create_default_session(spark: SparkSession) -> SparkSession:
    """Create a session with the default limits."""
    return configure_session(spark.newSession())


def create_low_limit_session(spark: SparkSession) -> SparkSession:
    """Create a session with limits low enough that a few rows trigger large-input code paths."""
    session = create_default_session(spark)
    session.conf.set(MAX_BROADCAST_ROWS.setting, "0")
    session.conf.set(MAX_GROUP_ROWS.setting, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
