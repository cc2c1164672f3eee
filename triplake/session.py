"""SparkSession builders, temporary configuration overrides and concurrent job execution."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_previous_settings: dict[tuple[int, str], str | None] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, storage and catalog settings come from the cluster configuration."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    app_name: str, cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession for notebooks and tests."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Reduce small-job overhead from zeroing memory pages, recompiling generated code and tracing Python calls.
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return build_session(app_name, {**local_defaults, **(settings or {})})


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    Overrides are reference counted, so contexts may nest or overlap across threads: the first
    to enter sets the value and the last to exit restores it.
    """
    with _settings_lock:
        for key, value in settings.items():
            setting_id = (id(spark), key)
            if not _setting_ref_counts[setting_id]:
                _previous_settings[setting_id] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _setting_ref_counts[setting_id] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _release_setting(spark, key)


def _release_setting(spark: SparkSession, key: str) -> None:
    setting_id = (id(spark), key)
    _setting_ref_counts[setting_id] -= 1
    if _setting_ref_counts[setting_id]:
        return
    del _setting_ref_counts[setting_id]
    previous = _previous_settings.pop(setting_id)
    if previous is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item in a thread pool, so that small jobs don't leave cores idle.

    All jobs finish before any exception is raised, so it is safe to retry immediately.
    """
    items = list(items)
    # Copy the caller's job group and other local properties once per thread rather than once per item.
    initializers = [
        inheritable_thread_target(spark)(lambda: None)
        for _ in items[:MAX_CONCURRENT_JOBS]
    ]
    with ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = [pool.submit(job, item) for item in items]
    return [future.result() for future in futures]
