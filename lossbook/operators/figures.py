"""Combine aggregate metrics from different tables into a single row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different column names into a single row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's row count in a column named after its keyword argument."""
    return combine_aggregates(
        *[df.agg(count("*").alias(name)) for name, df in tables.items()]
    )
