"""SparkSession setup and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are recommended for performance; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_task_limit: ContextVar[int] = ContextVar("task_limit")


def build_session(
    app_name: str = "stopline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended values for any unset options.

    Local mode defaults to one shuffle partition per core. Spark's default of 200 would make a streaming
    query commit 200 state store partitions in every micro-batch.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    recommended = dict(RECOMMENDED_SETTINGS)
    if is_local_mode(spark.sparkContext):
        recommended[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for key, value in recommended.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(sc: SparkContext) -> bool:
    """Return whether the application uses a local master rather than a cluster."""
    return sc.master.startswith("local")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that runs Python code.

    Spark coalesces shuffle partitions by size in bytes, but a few megabytes of compressed images
    take minutes to process. Such stages therefore set their partition count explicitly.
    """
    cores = spark.sparkContext.defaultParallelism
    target_count = max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return min(
        target_count,
        2 * cores if is_local_mode(spark.sparkContext) else target_count,
        _task_limit.get(target_count),
    )


@contextmanager
def task_limit(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Cap the task count of stages planned inside the block at ``tasks``.

    Intended for small micro-batches in a streaming query's own session, where empty tasks would dominate the cost.
    """
    previous_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    token = _task_limit.set(tasks)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(previous_partitions), tasks))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous_partitions)
        _task_limit.reset(token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle cores.

    Returns results in argument order. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
