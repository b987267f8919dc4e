"""Spark session settings that the jobs are tuned for, and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose join strategies from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, which needs no sort, when every partition of the smaller side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A micro-batch compiles more than the default of 100 classes, so all would be evicted before they could be reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# AQE coalesces small partitions but splits only skewed ones, so start with a high partition count on a cluster.
_MIN_CLUSTER_PARTITIONS = 2000
_PARTITIONS_PER_CORE = 8

# Spark sizes tasks by compressed bytes, but rows of ids take over ten times as much space in a hash table or a sort.
ROWS_PER_SMALL_TASK = 400_000
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def parallelism_settings(master: str, num_cores: int) -> dict[str, int]:
    """Return the parallelism settings for the given master and core count."""
    if master.startswith("local"):
        return {
            "spark.sql.shuffle.partitions": num_cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        }
    return {
        "spark.sql.shuffle.partitions": max(
            _MIN_CLUSTER_PARTITIONS, num_cores * _PARTITIONS_PER_CORE
        )
    }


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``SETTINGS`` and any ``overrides``, applying ``parallelism_settings`` where unset."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in parallelism_settings(
        spark.sparkContext.master, spark.sparkContext.defaultParallelism
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with this session's settings plus ``overrides``. The original session is unchanged."""
    new_session = spark.newSession()
    runtime_settings = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**runtime_settings, **overrides}.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a new session that splits scans and joins into small tasks."""
    return with_settings(spark, _SMALL_TASK_SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Raise a ``with_small_tasks`` session's shuffle partitions as needed to keep tasks small for ``row_count`` rows."""
    config_key = "spark.sql.shuffle.partitions"
    spark.conf.set(
        config_key,
        max(int(spark.conf.get(config_key)), row_count // ROWS_PER_SMALL_TASK + 1),
    )


def run_concurrently(*actions: Callable) -> list:
    """Run independent Spark actions or file listings concurrently and return their results in order.

    Each action inherits the caller's job group, tags and context. All actions finish before the first error is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item with ``run_concurrently``. Intended for small collections, such as the datasets."""
    return run_concurrently(*(partial(action, item) for item in items))
