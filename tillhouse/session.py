"""Spark session setup and concurrent execution of independent Spark actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings only improve performance; they do not affect results.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_unsorted_write_counts: Counter[SparkSession] = Counter()
_settings_lock = Lock()


def start_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently and return their results under the same keys.

    This lets small table writes overlap with large ones. The first failure is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes skip the per-task sort.

    Contexts may overlap across threads. A writer limit already set on the session is preserved.
    """
    with _settings_lock:
        manages_setting = (
            spark in _unsorted_write_counts or spark.conf.get(_OPEN_FILES) == "0"
        )
        if manages_setting:
            spark.conf.set(_OPEN_FILES, MAX_OPEN_FILES)
            _unsorted_write_counts[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _settings_lock:
                _unsorted_write_counts[spark] -= 1
                if not _unsorted_write_counts[spark]:
                    del _unsorted_write_counts[spark]
                    spark.conf.unset(_OPEN_FILES)
