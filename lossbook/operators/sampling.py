"""Deterministic fixed-size sampling, independent of partitioning."""

from pyspark.sql import DataFrame

from lossbook.functions.draws import hash_uniform


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes of the unique ``key``, ordered by hash.

    A limit alone would send ``size`` rows from every task to a single one, so the rows are
    pre-filtered first. The filter oversamples by a wide margin to leave enough rows.
    """
    key_hash = hash_uniform(key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash).limit(size)
