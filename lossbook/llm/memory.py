"""Limit the memory use of Python workers, which outlive tasks and count towards executor memory."""

import ctypes
import gc
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each running task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, size)


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the operating system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
