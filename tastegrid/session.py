"""Spark session defaults, shared scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.folders import VersionedFolder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


class _ScratchState:
    """Per-process scratch directory state. Tasks that serialize library code receive an empty instance."""

    def __init__(self) -> None:
        self.lock = threading.Lock()
        self.folders: dict[tuple[str, str], str] = {}
        self.scoped: ContextVar[str | None] = ContextVar(
            "scoped_scratch_folder", default=None
        )

    def __reduce__(self) -> tuple:
        return type(self), ()


_scratch = _ScratchState()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``master`` comes from spark-submit unless given."""
    builder = SparkSession.builder.appName("tastegrid").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch.lock:
        active_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = VersionedFolder(
                spark, f"file:{tempfile.gettempdir()}"
            ).child_until_exit("tastegrid")
        if not active_dir:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    root = checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _scratch.lock:
        if cache_key not in _scratch.folders:
            _scratch.folders[cache_key] = VersionedFolder(spark, root).child_until_exit(
                "tastegrid"
            )
    return f"{_scratch.scoped.get() or _scratch.folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block when it exits. Required for long-running streams."""
    with VersionedFolder(spark, checkpoint_root(spark)).temporary_child(
        "tastegrid"
    ) as path:
        token = _scratch.scoped.set(path)
        try:
            yield
        finally:
            _scratch.scoped.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count, which is read from the Parquet footers."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``action`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
