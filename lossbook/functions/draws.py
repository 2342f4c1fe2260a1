"""Deterministic pseudo-random values.

Each value is a hash of its key columns, so it is stable across partitioning changes and task
retries, which ``rand`` does not guarantee.
"""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def hash_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(*key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
