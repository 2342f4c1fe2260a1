"""Readers for the input tables, stored as one Parquet file or directory each in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data with the declared schema of the input table ``name``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]
