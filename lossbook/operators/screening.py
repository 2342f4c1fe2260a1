"""Bloom filter pre-filtering, so that rows that cannot match a set of keys avoid a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from lossbook.sources.scratch import materialize

# Maximum number of 64-bit words in the filter. Each key sets its bits within a single word.
_BLOOM_FILTER_WORDS = 1_000_000
_BLOOM_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    Neither output is shuffled. Only a Bloom filter of bounded size is broadcast, so the candidates
    still need an exact check; false positives grow beyond roughly ten million keys. Null is
    treated as a regular key. Each output scans ``df``, so it should be materialized.
    """
    key_hash = xxhash64(col(key).cast(df.schema[key].dataType))
    word_idx = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = lit(0)
    for seed in range(_BLOOM_BITS_PER_KEY):
        bit_idx = pmod(F.hash(key_hash, lit(seed)), lit(64))
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bloom = materialize(
        keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom), word_idx == col("_word"), "left")
    might_contain = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    candidates = probed.filter(might_contain)
    unmatched = probed.filter(~might_contain)
    return candidates.drop(*bloom.columns), unmatched.drop(*bloom.columns)
