"""Test helpers to build inputs, simulate crashes, run reference SQL and compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.schemas import INPUT_SCHEMAS
from lossbook.sources.tables import table_path
from lossbook.sources.warehouse import Table, Warehouse

Rows = list[dict[str, Any]]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_input(
    path: Path | str, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Write rows to a single Parquet file with the given input table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def _to_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before(table: Table, writes_allowed: int = 0) -> Iterator[None]:
    """Allow ``writes_allowed`` writes to ``table``, then simulate a crash before the next one."""
    original_writer = Warehouse._writer
    write_counter = count()

    def failing_writer(warehouse: Warehouse, target: Table, df: DataFrame):
        if target == table and next(write_counter) == writes_allowed:
            raise SimulatedCrash
        return original_writer(warehouse, target, df)

    with patch.object(Warehouse, "_writer", failing_writer), pytest.raises(
        SimulatedCrash
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse in a fresh namespace to simulate a new session without a metastore."""
    namespace = f"reopened_{uuid4().hex}"
    return Warehouse(
        warehouse.spark, str(warehouse.location), namespace, warehouse.table_format
    )


@contextmanager
def noting_reads(spark: SparkSession) -> Iterator[list[str]]:
    """Record the input file paths of each write in the block as a space-separated string."""
    df_class = type(spark.range(0))
    input_paths, original_write = [], df_class.write

    def recording_write(df: DataFrame):
        input_paths.append(" ".join(df.inputFiles()))
        return original_write.fget(df)

    with patch.object(df_class, "write", property(recording_write)):
        yield input_paths


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(df: DataFrame) -> Rows:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect one column as values or multiple columns as tuples, preserving row order."""
    selected = [tuple(row[column] for column in columns) for row in collect_rows(df)]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def run_sql(data_dir: str, sql: str) -> Rows:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = [
            column
            for column in expected_row
            if not _values_equal(actual_row[column], expected_row[column])
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def _row_sort_key(row: Mapping[str, Any]) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected
