"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A result that is read several times, or that feeds the next iteration of a loop, is written as
Parquet under ``spark.checkpoint.dir``. Unlike caching, this survives executor loss, truncates
the lineage and allows column pruning in downstream reads.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scrubwell.session import is_local, with_setting
from scrubwell.sources.folders import TempLocation, Location

_application_folders: dict[tuple[str, str | None], TempLocation] = {}
_application_folders_lock = threading.Lock()
_scratch_scope: ContextVar[TempLocation | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: TempLocation


def get_scratch_folder(spark: SparkSession) -> Location:
    """Return this application's subdirectory of the checkpoint directory, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            root_dir = Location.of(
                spark, checkpoint_dir or _get_local_scratch_root(sc.master)
            )
            scratch_dir = root_dir.fresh_child("scrubwell")
            scratch_dir.remove_on_exit()
            _application_folders[cache_key] = scratch_dir
        return _application_folders[cache_key]


def _get_local_scratch_root(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized inside the block when it exits.

    Jobs that write their output to tables use this so that streams and long-running sessions
    do not accumulate intermediate files.
    """
    scope_dir = get_scratch_folder(spark).fresh_child("scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files once it completes."""
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def store(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``df``, computing the aggregates in ``metrics`` in the same pass."""
    spark = df.sparkSession
    result_dir = (_scratch_scope.get() or get_scratch_folder(spark)).fresh_child(
        "result"
    )
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    df.write.parquet(result_dir.uri)
    result_df = spark.read.schema(df.schema).parquet(result_dir.uri)
    observed = observation.get if metrics else {}
    return MaterializedResult(
        result_df, {name: observed[name] for name in metrics}, result_dir
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back."""
    return store(df).rows
