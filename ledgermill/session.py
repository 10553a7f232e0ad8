"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    # An amount that overflows its type must fail the job, not turn into null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keeping one writer open per year partition lets a task skip the sort before writing.
    MAX_FILE_WRITERS_KEY: "16",
    # Capturing the Python call site of each column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports and micro-batches repeatedly generate the same few hundred classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the whole plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # There are no session-specific classes, and looking them up slows every code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_settings_lock = Lock()
_previous_settings: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. If omitted, `master` is set by spark-submit."""
    builder = SparkSession.builder.appName("ledgermill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def holding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the setting `key` a `value` within the block.

    Threads share the setting, so the last one to leave restores it, whichever came first.
    """
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, previous_values.pop())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
