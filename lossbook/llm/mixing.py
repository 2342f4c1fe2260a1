"""Mix sources to target weights using deterministic hash-threshold sampling.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by
documents whose hash is below a threshold, which is found with histograms instead of a document
sort: word counts are summed by source and hash bucket, and only the bucket in which the budget is
reached is refined. All budgets use the same hashes, so a smaller mix is a subset of any larger one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lossbook.llm.columns import (
    pack_row_struct,
    unpack_row_struct,
    sanitized_text,
    word_count,
)
from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.operators.ordered import row_number, scan_in_order
from lossbook.sources.scratch import materialize

ROTATING_WEIGHTS = (1.0, 2.0, 3.0)

_HASH_BITS = 60
_BUCKET_BITS = 12


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` (word count) and ``draw`` (sampling hash).

    This is the only scan of the texts that planning needs. A null text has size 0.
    """
    size = word_count(col("text")).alias("size")
    return materialize(
        documents.select("doc_id", "source", size, _sampling_hash(seed).alias("draw"))
    )


def rotating_weights(
    sizes: DataFrame, cycle: Sequence[float] = ROTATING_WEIGHTS
) -> DataFrame:
    """Assign source weights round-robin from ``cycle``, in code point order with nulls last."""
    sort_keys = [col("source").isNull().alias("is_null"), "source"]
    ranked = scan_in_order(
        sizes.select("source").distinct(), [], sort_keys, place=row_number()
    )
    cycle_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_idx).alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Mapping[str, float] | None = None,
    max_epochs: int = 3,
) -> DataFrame:
    """Build a materialized sampling plan with one row per ``budget`` and ``source``.

    ``sizes`` comes from :func:`measure_documents`. ``budgets`` maps names to fractions of the
    corpus word count and defaults to ``{"full": 1.0}``. Each budget is split across sources by
    ``weights``; missing or negative weights count as 0 and duplicate entries are summed. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. Null is treated as a regular source.

    The plan contains ``source_size``, ``target``, the number of full ``epochs``, and the hash
    ``threshold`` below which a document gets one extra copy. The sample deviates from the target by
    at most half the size of one document, or of one set of exact duplicates, which share a hash.
    """
    weight = F.sum(greatest(col("weight").cast("double"), lit(0.0))).alias("weight")
    sources = materialize(
        join_lookup(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy("source").agg(weight),
            ["source"],
            match_nulls=True,
        ).fillna(0.0, "weight")
    )
    cap = col("source_size").cast("double") * max_epochs
    targets = [
        struct(
            lit(name).alias("budget"),
            least(cap, col("weight") * _words_per_weight(sources, share, cap)).alias(
                "target"
            ),
        )
        for name, share in (budgets or {"full": 1.0}).items()
    ]
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = sources.select("source", "source_size", inline(array(*targets)))
    return _find_thresholds(sizes, plan.withColumn("epochs", epochs))


def with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to the plan on ``source`` and compute ``copies`` per budget from their ``draw``."""
    joined = join_materialized(df, plan, ["source"], "inner", match_nulls=True)
    extra_copy = (col("draw") < col("threshold")).cast("long")
    return joined.withColumn("copies", col("epochs") + extra_copy)


def sample_mix(
    documents: DataFrame, plan: DataFrame, budget: str = "full", seed: int = 0
) -> DataFrame:
    """Return each document's planned copies. Use the same ``seed`` as :func:`measure_documents`."""
    hashed = pack_row_struct(documents, source=col("source"), draw=_sampling_hash(seed))
    planned = with_copies(hashed, plan.filter(col("budget") == budget))
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_row_struct(planned.withColumn("copy", exploded_copies))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", sanitized_text()), 64 - _HASH_BITS
    )


def _words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Find the rate at which the capped targets sum to the budget, or all reach their cap."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        words, capped_words, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not free_weight
            or (new_rate := (share * words - capped_words) / free_weight) <= rate
        ):
            return rate
        rate = new_rate


def _find_thresholds(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Refine each threshold from the full hash range, ``_BUCKET_BITS`` bits at a time.

    While a plan row is unresolved, ``threshold`` is the start of its boundary bucket and
    ``wanted`` is the number of words still needed from that bucket.
    """
    keys = ["budget", "source"]
    residual = col("target") - col("epochs") * col("source_size")
    plan = materialize(
        plan.withColumns({"threshold": lit(0).cast("long"), "wanted": residual})
    )
    for range_bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
        pending = plan.filter("wanted > 0").select(*keys, "threshold", "wanted")
        if pending.isEmpty():
            break
        candidates = join_materialized(
            sizes, pending, ["source"], "inner", match_nulls=True
        ).filter(shiftright("draw", range_bits) == shiftright("threshold", range_bits))
        refined = _boundary_buckets(candidates, keys, range_bits - _BUCKET_BITS)
        plan = materialize(
            join_lookup(plan, refined, keys, match_nulls=True)
            .withColumn("threshold", coalesce("new_threshold", "threshold"))
            .withColumn("wanted", col("new_wanted"))
            .drop("new_threshold", "new_wanted")
        )
    return plan.drop("wanted")


def _boundary_buckets(
    candidates: DataFrame, keys: list[str], bucket_bits: int
) -> DataFrame:
    """Find the bucket in which each key's cumulative word count reaches ``wanted``.

    A bucket with a single hash cannot be split, so it is included or excluded, whichever is closer
    to the target.
    """
    bucket = shiftleft(shiftright("draw", bucket_bits), bucket_bits).alias("bucket")
    histogram = candidates.groupBy(*keys, "wanted", bucket).agg(
        F.sum("size").alias("words"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )
    cumulative_words = F.sum("words").over(Window.partitionBy(*keys).orderBy("bucket"))
    residual = col("left")
    bucket_words = col("words")
    include_bucket = col("is_single") & (2 * residual >= bucket_words)
    return (
        histogram.withColumn("left", col("wanted") - (cumulative_words - bucket_words))
        .filter((residual > 0) & (residual <= bucket_words))
        .select(
            *keys,
            (col("bucket") + include_bucket.cast("long") * 2**bucket_bits).alias(
                "new_threshold"
            ),
            when(~col("is_single"), residual).alias("new_wanted"),
        )
    )
