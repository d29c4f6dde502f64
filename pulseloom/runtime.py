"""Helpers for Spark session setup, checkpointing, join hints and parallelism."""

import math
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakSet

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20

# Number of points that a task can sort twice over without spilling to disk.
MAX_TASK_ROWS = 500_000

# Approximate maximum bytes per task when coalescing the small partitions of an intermediate result.
COMPACT_TASK_BYTES = 8 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Limit off-heap memory use: several copies of each Arrow batch exist during the transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # One job run generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would force a recompile for every stream and query the driver for each unknown class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: WeakSet[DataFrame] = WeakSet()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results don't depend on them."""
    conf = (
        SparkConf()
        .setAppName("pulseloom")
        .setAll((SESSION_SETTINGS | (settings or {})).items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        os.path.join(tempfile.gettempdir(), "pulseloom")
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss.

    An already materialized DataFrame is returned unchanged, so callers don't need to coordinate.
    """
    if rows in _materialized:
        return rows
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    checkpointed = rows.checkpoint()
    _materialized.add(checkpointed)
    return checkpointed


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, Counter[str]]:
    """Materialize a DataFrame and collect counts or sums as observed metrics, without running an extra job."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation,
            *(F.zeroifnull(total).alias(name) for name, total in totals.items()),
        )
    )
    return checkpointed, Counter(observation.get)


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of primitive types and numeric arrays, then coalesce it by size to minimize task waves.

    Even a small result can have as many partitions as the preceding shuffle. The driver tracks every task, so a job
    that repeatedly reads many such results would fill driver memory with metadata for near-empty tasks.
    """
    if rows in _materialized:
        return rows
    column_sizes = [
        F.octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    column_sizes += [
        F.array_size(name).cast("long") * 8
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        map(F.zeroifnull, column_sizes), F.lit(8 * len(rows.columns)).cast("long")
    )
    checkpointed, metrics = materialize_with_metrics(rows, n_bytes=F.sum(row_bytes))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    coalesced = checkpointed.coalesce(
        n_cores * (metrics["n_bytes"] // (n_cores * COMPACT_TASK_BYTES) + 1)
    )
    _materialized.add(coalesced)
    return coalesced


def estimate_total_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an upper bound on the total size of the given primitive columns."""
    return F.coalesce(
        F.sum(F.octet_length(F.concat_ws("", *columns)) + 24 * len(columns)), F.lit(0)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame of any schema to check whether it fits the broadcast limit. It should be cheap to read."""
    string_rows = rows.select(*(F.col(name).cast("string") for name in rows.columns))
    return (
        string_rows.agg(estimate_total_bytes(rows.columns)).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def is_within_broadcast_limit(n_bytes: int) -> bool:
    """Return whether a size from ``estimate_total_bytes`` is within the broadcast limit."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(keys: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if the join keys are small enough, and a sort-merge join otherwise.

    Spark can only estimate their size, and would shuffle the large side before learning the actual size. The keys
    are scanned here unless ``n_bytes`` (from ``estimate_total_bytes``) is given, so they should be cheap to read.
    """
    can_broadcast = (
        fits_broadcast(keys) if n_bytes is None else is_within_broadcast_limit(n_bytes)
    )
    return F.broadcast(keys) if can_broadcast else keys.hint("merge")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks over which a hot key should be spread."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_sort_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count to sort ``n_rows`` in memory, rounded up to full waves, or 0 if the default suffices."""
    n_cores = spark.sparkContext.defaultParallelism
    if n_rows <= MAX_TASK_ROWS * min(
        n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return 0
    return n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS))


def run_concurrently[Item, Result](
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently, such as one write per signal table."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent callables concurrently and return their results in argument order."""
    return list(
        run_concurrently(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )
