"""Spark session setup and helpers for the logbook jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid recompilation: a load generates more than the 100 classes Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("airledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T](
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
