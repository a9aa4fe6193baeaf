"""Helpers for configuring the SparkSession and running actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worthwhile even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default cache holds, so streaming would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName("reeltally")
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless a limit is already set. A task uses many times the batch size in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def get_task_count(spark: SparkSession) -> int:
    """Return a task count of one to four per core, for stages that Spark does not size automatically."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * cores)
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate the DataFrame and discard the result."""
    df.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run Spark actions concurrently and return their results in order.

    This keeps the cluster busy while an action waits on straggler tasks. All actions finish before
    the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
