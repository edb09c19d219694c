"""Create and configure Spark sessions, and run independent Spark actions concurrently."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with externally created sessions.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, and a single job exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes, and per-session class lookup slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default launches one task per hourly partition just to list files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_MAX_CONCURRENT_ACTIONS = 8

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 2**25
_split_lock = threading.Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_split_exit_stacks: dict[SparkSession, ExitStack] = {}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("chandlery")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort in memory. Thread-safe."""
    with _split_lock:
        exit_stack = _split_exit_stacks.setdefault(spark, ExitStack())
        if _parse_byte_size(spark.conf.get(_SPLIT_SETTING)) > _SMALL_SPLIT_BYTES:
            overrides = {_SPLIT_SETTING: str(_SMALL_SPLIT_BYTES)}
            exit_stack.enter_context(session_settings(spark, overrides))
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                _split_exit_stacks.pop(spark).close()


def side_by_side(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool so the Spark jobs execute concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap the action per item: each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as '128MB', '16m' or '4096', to bytes."""
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
