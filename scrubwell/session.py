"""Helpers for creating a SparkSession, managing its configuration and running jobs concurrently."""

import contextvars
import re
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
# Sorting this many reports along with their keys takes a few hundred megabytes of memory.
_ROWS_PER_TASK = 1_000_000

_overridden_settings: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_settings_lock = threading.Lock()


def get_session(name: str = "scrubwell") -> SparkSession:
    """Return the active session, or create one with the configuration passed to ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(name).getOrCreate()
    )


def is_local(master: str) -> bool:
    """Return whether ``master`` is single-process local mode, where local paths act as shared storage."""
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _SIZE_UNITS[unit]


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores it."""
    with _settings_lock:
        _overridden_settings[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _overridden_settings[spark, name].pop())


def scale_shuffle_partitions(table: DataFrame) -> AbstractContextManager[None]:
    """Temporarily increase shuffle partitions so that each partition of ``table`` fits in memory.

    Triggers a count, which is cheap for a materialized table. Never lowers the session's setting.
    """
    spark = table.sparkSession
    num_partitions = table.count() // _ROWS_PER_TASK
    if num_partitions <= get_shuffle_partitions(spark):
        return nullcontext()
    return with_setting(spark, "spark.sql.shuffle.partitions", num_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Overlapping the jobs keeps the cluster from idling while one waits on straggler tasks.
    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
