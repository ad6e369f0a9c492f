"""Session settings, the shared scratch directory and concurrent submission of Spark jobs."""

from __future__ import annotations

import functools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vaultloom.storage.folders import write_and_read_parquet

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Years, days and the string form of hashed timestamps are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Split a skewed join even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance tuning only, so values already set on the session take precedence.
TUNING_SETTINGS = {
    # By default a partition must be five times the median and over 256 MB before it is split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A task writes only a few year partitions, so keep a writer open for each instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Lets the same stage reuse one generated class across years, tables and batches.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Also overridable. Applied only on a cluster, where streaming state can outgrow the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Only for sessions created here: these are fixed at startup or would affect a caller's own files.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A vault load compiles a few hundred classes, which every later load or batch reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression dominates small jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Upper bounds applied by `small_tasks`. A task that joins and then aggregates holds its rows in a
# sort buffer and two hash tables, which together take about 30 times the compressed size.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_setup_lock = threading.RLock()


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size above which an operator switches strategy. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured on the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of hash key rows to broadcast, about 50 MB in memory.
MAX_BROADCAST_ROWS = SizeThreshold("spark.vaultloom.maxBroadcastRows", 500_000)

# Maximum number of rows per key or group to sort in a single task.
MAX_GROUP_ROWS = SizeThreshold("spark.vaultloom.maxGroupRows", 250_000)

# Target number of rows per shuffle partition in `small_tasks`.
TASK_ROWS = SizeThreshold("spark.vaultloom.taskRows", 500_000)


def build_session(
    app_name: str = "vaultloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session for the jobs. Without `master`, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = (
        TUNING_SETTINGS
        if _is_local(spark)
        else TUNING_SETTINGS | ROCKSDB_STATE_SETTINGS
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily cap task size, so jobs over `row_count` rows scale out to more tasks.

    Sorts and aggregations hold a task's rows in memory. To bound that, scans use smaller splits
    and the shuffle partition count scales with the row count; AQE coalesces any small partitions.
    Join partitions skewed by a hot key are split at a lower threshold.
    Session settings that already give smaller tasks are kept, and all are restored on exit.
    """
    conf = spark.conf
    with _setup_lock:
        overrides = {
            name: limit
            for name, limit in SMALL_TASK_BYTES.items()
            if _parse_bytes(conf.get(name)) > limit
        }
        num_partitions = math.ceil(row_count / TASK_ROWS.of(spark))
        configured = conf.get(_INITIAL_PARTITIONS, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if num_partitions > int(configured):
            overrides[_INITIAL_PARTITIONS] = num_partitions
        original_values = {name: conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            conf.set(name, str(value))
    try:
        yield
    finally:
        with _setup_lock:
            for name, value in original_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def _parse_bytes(size: str | None) -> float:
    """Parse a size such as `64m` or `64MB` into bytes. Return infinity if it cannot be parsed."""
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", (size or "").strip().lower())
    return int(match[1]) << 10 * "bkmgtp".index(match[2] or "b") if match else math.inf


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="vaultloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a folder that lasts as long as the
    process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so they survive executor loss."""
    spark = rows.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return them with the aggregate `metrics` observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so the optimizer knows its size.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return write_and_read_parquet(
        rows, new_scratch_path(rows.sparkSession, "step"), partition_by
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle.

    Waits for all actions to finish before raising the first failure.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` concurrently to a small, fixed collection of items, such as tables."""
    return run_concurrently(spark, [functools.partial(action, item) for item in items])
