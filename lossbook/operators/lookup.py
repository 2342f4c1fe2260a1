"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lossbook.session import shuffle_partitions
from lossbook.sources.scratch import materialize, estimate_scan_bytes

BROADCAST_LIMIT_SETTING = "spark.lossbook.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
_SKIP_ROW_COUNT_BYTES = 256 * 2**10

# Only the most frequent keys are salted. Any key past this limit accounts for less than
# 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_ROWS = 1_000
_SALTS_PER_TASK = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Materialize ``lookup`` so its size is known, then join with :func:`join_materialized`."""
    return join_materialized(
        df, materialize(lookup), keys, how, match_nulls=match_nulls
    )


def join_materialized(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has at most a few rows per key.

    A lookup within the broadcast limit is broadcast, which avoids shuffling ``df``. A larger one
    uses a sort-merge join with hot keys salted across tasks; detecting those keys takes an extra
    scan of ``df``. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``, and ``match_nulls``
    enables null-safe key comparison.
    """
    if _fits_broadcast(lookup):
        return _join(df, broadcast(lookup), keys, how, match_nulls)
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys.isEmpty():
        return _join(df, lookup.hint("merge"), keys, how, match_nulls)
    salted_df, salted_lookup = _salt(df, lookup, keys, hot_keys)
    return _join(salted_df, salted_lookup, [*keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Check both the size in bytes and the row count, since files may be highly compressed."""
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    size_bytes = estimate_scan_bytes(lookup)
    if size_bytes > int(limit):
        return False
    return size_bytes <= _SKIP_ROW_COUNT_BYTES or lookup.count() <= MAX_BROADCAST_ROWS


def _join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        equal_null(key, lookup_key) if match_nulls else col(key) == col(lookup_key)
        for key, lookup_key in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the most frequent keys in a sample, each with its salt count."""
    max_salts = lit(_SALTS_PER_TASK * shuffle_partitions(df.sparkSession))
    return materialize(
        df.select(xxhash64(*keys).alias("_hot_key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(col("count") >= _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select("_hot_key", least("count", max_salts).alias("_salts"))
    )


def _salt(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key's rows round-robin, and replicate its lookup rows once per salt.

    Unlike hashing, round-robin also distributes identical rows. Hot-key rows are sorted within
    each partition first, so that a retried task assigns the same salts.
    """

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_hot_key"), "left"
        )

    num_salts = coalesce("_salts", lit(1))
    row_hash = when(num_salts > 1, xxhash64(struct("*").cast("string")))
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    salted_df = (
        with_salt_count(df)
        .withColumn("_content", row_hash)
        .sortWithinPartitions("_hot_key", "_content")
        .withColumn("_salt", pmod(round_robin_index, num_salts))
        .drop("_hot_key", "_salts", "_content")
    )
    salted_lookup = (
        with_salt_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_hot_key", "_salts")
    )
    return salted_df, salted_lookup.hint("merge")
