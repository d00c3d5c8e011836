"""Utilities for creating a Spark session and sharing it across concurrent jobs."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Runs independent steps concurrently and returns their results in input order.
ConcurrentRunner = Callable[[Iterable[Callable[[], Any]]], list[Any]]

# Per (session, config key): the original value keyed by None, then the active overrides, oldest first.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = Lock()
# A worker with more GC-tracked objects than this at the start of a task has imported new libraries.
_MAX_GC_TRACKED_OBJECTS = 20_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("foldsmith").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts in different threads may exit in any order: the most recent active override takes precedence, and the
    last context to exit restores the original value.
    """
    token = object()
    try:
        with _SETTINGS_LOCK:
            for name, value in settings.items():
                _OVERRIDES.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )[token] = value
            for name, value in settings.items():
                spark.conf.set(name, value)
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in settings:
                _remove_override(spark, name, token)


def _remove_override(spark: SparkSession, name: str, token: object) -> None:
    overrides = _OVERRIDES[spark, name]
    del overrides[token]
    if len(overrides) == 1:
        del _OVERRIDES[spark, name]
    if (latest_value := next(reversed(overrides.values()))) is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, latest_value)


def broadcast_with_worker_cache(
    spark: SparkSession, source: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast `source` (plain data of known size) and return a function that tasks call to get `build(source)`.

    Each Python worker builds the object once and reuses it, including its internal caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def reduce_worker_gc_overhead() -> None:
    """Freeze existing objects to reduce GC overhead. Call first in short, frequent tasks, before reading any rows.

    Python workers run garbage collection after every task, and scanning imported libraries takes longer than a short
    task itself. Freezing excludes them from later collections; objects allocated afterwards are still collected.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    Iterative fits leave executors idle between short jobs, so submitting several at once improves utilization.
    The steps inherit the caller's job group and are cancelled along with it.
    """
    steps = list(steps)
    with side_by_side_steps(spark, len(steps)) as run:
        return run(steps)


@contextmanager
def side_by_side_steps(spark: SparkSession, width: int) -> Iterator[ConcurrentRunner]:
    """Yield a reusable equivalent of `run_concurrently` for use in loops.

    Its `width` threads and their Spark connections stay alive until the context exits.
    """
    with create_job_thread_pool(spark, width) as pool:
        yield lambda steps: [
            future.result() for future in [pool.submit(step) for step in steps]
        ]


def create_job_thread_pool(spark: SparkSession, width: int) -> ThreadPoolExecutor:
    """Create a pool of `width` threads that inherit the caller's Spark job group."""
    return ThreadPoolExecutor(
        max(width, 1), initializer=inheritable_thread_target(spark)(lambda: None)
    )
