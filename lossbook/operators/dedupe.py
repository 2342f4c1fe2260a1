"""Deduplication and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, xxhash64
from pyspark.sql.types import StringType

from lossbook.operators.screening import split_by_bloom_filter


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies rank limits of up to 1000 within each task before the shuffle, so even a heavily
    skewed group sends only ``limit`` rows per task to its reducer.
    """
    # Spark sorts fastest when keys differ in their first eight bytes, but ids often share a prefix.
    hash_prefix = (
        [xxhash64(*keys)] if df.schema[keys[0]].dataType == StringType() else []
    )
    rank = row_number().over(Window.partitionBy(*hash_prefix, *keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a possibly duplicate key and the rest, shuffling only the keys."""
    key_counts = df.groupBy(key).agg(count("*").alias("_occurrences"))
    return split_by_bloom_filter(df, key_counts.filter("_occurrences > 1"), key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key, for tables where rows with the same key are identical.

    This is an aggregation, so filters on other columns are not pushed below it. Expensive upstream
    columns are therefore computed once, and their inputs are never shuffled.
    """
    return df.dropDuplicates([key])


def distinct_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated rows of ``left`` whose key does not occur in ``right``.

    Both sides are reduced to one row per key first, so a hot key cannot skew the join. An outer
    join is used because Spark would push an anti join below that aggregation.
    """
    key_counts = right.groupBy(key).agg(count("*").alias("_occurrences"))
    joined = deduplicate_by_key(left, key).join(key_counts, key, "left")
    return joined.filter(col("_occurrences").isNull()).drop("_occurrences")
