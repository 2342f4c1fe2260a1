"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes near duplicates, resamples to the target source weights and packs
the result. Each stage is materialized as Parquet and read back by the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm import mixing, toxicity
from lossbook.llm.memory import use_small_batches
from lossbook.llm.near_duplicates import drop_near_duplicates
from lossbook.llm.packing import packing_manifest
from lossbook.llm.queries import LABEL_CHAIN, REJECTED_LABELS, read_corpus_table
from lossbook.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labels in ``sf_dir`` and drop the documents it rejects."""
    use_small_batches(spark)
    chain = toxicity.train_chain(
        docs, read_corpus_table(spark, sf_dir, "labels"), LABEL_CHAIN
    )
    return toxicity.drop_toxic(docs, chain, REJECTED_LABELS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group, and all documents with no words."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source to the same total word count. Each document appears 0 to 3 times."""
    sizes = mixing.measure_documents(docs)
    return mixing.sample_mix(
        docs, mixing.plan_mix(sizes, mixing.rotating_weights(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed position of every chunk. Repeated documents are packed once per copy."""
    use_small_batches(spark)
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
