"""SparkSession setup, default configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied only when neither the cluster nor the caller has set a value.
DEFAULT_SETTINGS = {
    # Without this, AQE skips skew join optimisation whenever the next operator could reuse the
    # join's partitioning, so a hot key (a promoted item or a crawler) ends up in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SETTINGS`` without overriding explicitly configured values."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark setting. Streams started in the block keep the override."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if spark.conf.get(key, None) != previous_value:
            spark.conf.set(key, previous_value)


def build_session(
    app_name: str = "aislewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so straggler tasks do not idle the cluster.

    Threads inherit the caller's job group and scratch directory. On failure, calls that have not
    started are cancelled.
    """
    context = copy_context()

    def run_in_context(item: Item) -> Result:
        return context.copy().run(func, item)

    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap each call separately, as each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_context), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
