"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory set by ``spark.checkpoint.dir``, in a
per-application subdirectory that is deleted on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lossbook.session import is_local
from lossbook.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_own_folders: dict[str, OwnedFolder] = {}
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` or application ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _own_folders:
        app_dir = OwnedFolder(spark, f"{checkpoint_dir}/lossbook-{uuid4().hex}")
        app_dir.remove_on_exit()
        _own_folders[checkpoint_dir] = app_dir
    return f"{_scope.get() or _own_folders[checkpoint_dir]}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that this thread wrote inside the block."""
    scope_dir = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def release_scratch() -> None:
    """Free scratch space between jobs in a long-lived session. Prior results become unreadable."""
    while _own_folders:
        _own_folders.popitem()[1].remove()


def materialize(rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage like ``checkpoint``. Using Parquet also enables column pruning and
    gives Spark accurate size statistics for join planning.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-pass computation and delete its intermediate data."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` within the block, preserving order. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the size of a file scan in bytes, accounting for column pruning."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
