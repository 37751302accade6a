"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM doesn't JIT-compile methods above this size, so have Spark generate several smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site per expression doubles the time it takes to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Small partitioned writes are dominated by opening files, so keep them parallel across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and don't affect results."""
    builder = SparkSession.builder.appName("policymill").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return tune_partition_discovery(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_partition_discovery(spark: SparkSession) -> SparkSession:
    """Run partition discovery with one task per core instead of one per folder, unless already configured."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(spark.sparkContext.defaultParallelism))
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Cached partitions are recomputed if their executor is lost."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
