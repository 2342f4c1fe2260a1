"""Persist fixed-size model arrays as a Parquet table, or distribute them to tasks."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


class SharedArrays:
    """A snapshot of named arrays that any task can read.

    Even a destroyed broadcast leaves a file on every executor until the JVM garbage-collects it,
    so successive model versions accumulate on disk. If ``path``, an unused scratch path, is on a
    mounted filesystem, all tasks read a single file there. Otherwise, the arrays are broadcast.
    """

    def __init__(
        self, spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
    ) -> None:
        scheme, _, self._path = path.partition(":")
        self._names = list(arrays)
        self._broadcast = None
        if scheme == "file":
            with open(self._path, "xb") as file:
                for array in arrays.values():
                    np.save(file, array, allow_pickle=False)
        else:
            self._broadcast = spark.sparkContext.broadcast(dict(arrays))

    def read(self) -> dict[str, np.ndarray]:
        """Return the arrays keyed by name. Callers must not mutate them."""
        if self._broadcast is not None:
            return self._broadcast.value
        with open(self._path, "rb") as file:
            return {name: np.load(file) for name in self._names}

    def release(self) -> None:
        """Destroy the broadcast, if any. Call only once no task needs the arrays."""
        if self._broadcast is not None:
            self._broadcast.destroy()


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write one row per array to a new directory, serialized as ``.npy`` without pickling."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by :func:`write_arrays`, keyed by name."""
    rows = spark.read.parquet(path).collect()
    return {row["name"]: np.load(io.BytesIO(row["content"])) for row in rows}


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
