"""Skew-resistant stream deduplication.

A streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so on its own it
would send every duplicate of a hot key to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_DEDUP_BUCKETS = 256


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit exactly one row per key, deduplicating on a salted key first to reduce skew."""
    salted = stream.withColumn("_lane", spark_partition_id() % _DEDUP_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])
