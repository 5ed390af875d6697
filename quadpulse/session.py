"""SparkSession configuration and helpers for running jobs concurrently."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow payload values with duplicate keys to be profiled like any other JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Iterative jobs write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active `default_setting` contexts, keyed by (session, config key).
_active_contexts: Counter = Counter()
_config_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and memory come from spark-submit or `overrides`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("quadpulse").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a session config value, unless the session sets it explicitly.

    Concurrent contexts share the setting, and the last one to exit unsets it.
    """
    context_key = spark._jsparkSession, key
    with _config_lock:
        is_managed = (
            context_key in _active_contexts or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _active_contexts[context_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _config_lock:
                _active_contexts[context_key] -= 1
                if not _active_contexts[context_key]:
                    del _active_contexts[context_key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle.

    Waits for all jobs to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
