"""Spark session configuration, and helpers for concurrency, memory sizing and repartitioning."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# The library works without any of these settings; they affect only performance and robustness.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The indicator windows alone generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Below this input size, a separate task is not worth the overhead.
_MIN_BYTES_PER_TASK = 128 << 10


def build_session(
    app_name: str = "tickertone",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over the SQL defaults."""
    session_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=session_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in session_conf and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, thread_targets))


def storage_memory(spark: SparkSession) -> int:
    """Return the total memory that the running executors can use for caching, in bytes."""
    context = spark.sparkContext._jsc.sc()
    statuses = context.getExecutorMemoryStatus().toList()
    capacities = {
        status._1(): status._2()._1()
        for status in map(statuses.apply, range(statuses.size()))
    }
    # The driver is listed too, but only caches data in local mode.
    driver_capacity = capacities.pop(
        context.env().blockManager().blockManagerId().hostPort(), 0
    )
    return sum(capacities.values()) or driver_capacity


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full number of shuffle partitions before compute-heavy work.

    Adaptive query execution coalesces partitions by size, which would otherwise limit such work to a few tasks.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _input_bytes(df: DataFrame) -> int | None:
    """Return the stored size of the source tables of ``df`` in bytes, or None if unknown. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    # Spark reports Long.MaxValue for a table of unknown size.
    return total_bytes if total_bytes < 2**63 - 1 else None


def repartition_by_size(df: DataFrame, *keys: str, bytes_per_task: int) -> DataFrame:
    """Repartition by ``keys`` so that tasks average at most ``bytes_per_task`` of stored input.

    The partition count is rounded up to a multiple of the core count, unless that would make tasks too small.
    Falls back to ``repartition_for_compute`` if the input size is unknown.
    """
    size = _input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size is None:
        return repartition_for_compute(df, *keys)
    num_partitions = cores * math.ceil(size / bytes_per_task / cores)
    return df.repartition(
        max(
            2,
            min(
                num_partitions,
                math.ceil(size / min(_MIN_BYTES_PER_TASK, bytes_per_task)),
            ),
        ),
        *keys,
    )
