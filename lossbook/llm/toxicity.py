"""Toxic document detection with a chain of linear classifiers.

Categories are predicted in sequence, and each model uses the probabilities from all earlier models
as features alongside the words of the text. Training uses out-of-fold probabilities to avoid label
leakage, so later models weight them according to how well they generalize to unseen texts.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    size,
    xxhash64,
)

from lossbook.llm import logistic
from lossbook.llm.columns import pack_row_struct, unpack_row_struct, sanitized_text
from lossbook.llm.logistic import WORD_BITS, LinearModel, WordSets
from lossbook.llm.saved_arrays import read_arrays, write_arrays
from lossbook.llm.words import text_slices
from lossbook.operators.dedupe import first_per_key
from lossbook.operators.sampling import sample_by_hash
from lossbook.sources.scratch import materialize

_WORD = re.compile(r"\w+")

# Approximate a word's stem by its prefix, which keeps stemming language-independent.
_STEM_LETTERS = 5


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        word_sets, dense = _build_features(_hash_distinct_words(texts))
        for model in self.models:
            dense = np.column_stack([dense, model.probabilities(word_sets, dense)])
        return dense[:, -len(self.models) :]


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    max_examples: int = 20_000,
    max_words: int = 6_000_000,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has a ``doc_id`` and a 0/1 column per category.

    Training uses a deterministic random sample of at most ``max_examples`` distinct, untruncated
    texts with at most ``max_words`` words in total, counting each word once per text. Null labels
    are treated as unknown, and conflicting labels resolve to 1. With no labels, every probability
    is 0.5.
    """
    examples = _sample_training_examples(
        documents, labels, categories, max_examples, max_words
    )
    word_sets, dense = _build_features(examples["words"].combine_chunks())
    flat_labels = (
        examples["labels"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    fold_ids = np.arange(examples.num_rows) % folds
    models = []
    for targets in flat_labels.reshape(-1, len(categories)).T:
        models.append(logistic.fit(word_sets, dense, targets))
        if len(models) < len(categories):
            dense = np.column_stack(
                [dense, predict_out_of_fold(word_sets, dense, targets, fold_ids)]
            )
    return ClassifierChain(tuple(categories), tuple(models))


def predict_out_of_fold(
    texts: WordSets, dense: np.ndarray, targets: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each text's probability with a model trained on the other folds."""
    predictions = np.empty(len(targets))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        model = logistic.fit(texts, dense, np.where(is_held_out, np.nan, targets))
        predictions[is_held_out] = model.probabilities(texts, dense)[is_held_out]
    return predictions


def classify(
    documents: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each full ``text`` and add ``is_toxic`` and ``<category>_probability`` columns.

    A text is toxic if any category in ``reject`` (default: all) scores above ``threshold``.
    Null text is treated as empty, and identical texts get identical results. No shuffle is needed.
    """
    scored = pack_row_struct(documents, scores=_predict_probabilities(chain))
    scores = {name: col("scores")[index] for index, name in enumerate(chain.categories)}
    max_score = array_max(
        F.array(*[scores[name] for name in reject or chain.categories])
    )
    probabilities = {f"{name}_probability": score for name, score in scores.items()}
    return unpack_row_struct(scored, is_toxic=max_score > threshold, **probabilities)


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that :func:`classify` flags as toxic, preserving the input columns."""
    classified = classify(
        pack_row_struct(documents, text=col("text")), chain, reject, threshold
    )
    return unpack_row_struct(classified.filter(~col("is_toxic")))


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Save a chain to a new directory so that later crawls are scored with the same models."""
    weights = {
        f"{name} {index}": array
        for index, model in enumerate(chain.models)
        for name, array in vars(model).items()
    }
    write_arrays(spark, path, {"categories": chain.categories, **weights})


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    """Load a chain written by :func:`save_chain`."""
    arrays = read_arrays(spark, path)
    categories = tuple(arrays["categories"].tolist())
    models = tuple(
        LinearModel(*(arrays[f"{field.name} {index}"] for field in fields(LinearModel)))
        for index in range(len(categories))
    )
    return ClassifierChain(categories, models)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @arrow_udf("array<double>")
    def predict_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in text_slices(pa.record_batch({"text": batch}) for batch in texts):
            yield pa.array(
                list(chain.probabilities(rows["text"])), pa.list_(pa.float64())
            )

    return predict_batches(sanitized_text())


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    """Hash each text's distinct words, tokenized as lowercase runs of letters and digits."""
    hashes = []
    for text in texts:
        words = dict.fromkeys(_WORD.findall(text.as_py().lower()))
        stem_hashes = _hash_words([word[:_STEM_LETTERS] for word in words])
        hashes.append(stem_hashes << WORD_BITS | _hash_words(words) % 2**WORD_BITS)
    return pa.array(hashes, pa.list_(pa.int64()))


def _hash_words(words: Iterable[str]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, words))
    return np.fromiter(digests, np.uint64).view(np.int64)


def _build_features(word_hashes: pa.ListArray) -> tuple[WordSets, np.ndarray]:
    """Build the first model's features: word sets, an intercept and the log word count."""
    encoded = word_hashes.flatten().dictionary_encode()
    word_counts = word_hashes.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
    word_sets = WordSets(
        encoded.dictionary.to_numpy(), row_indices, encoded.indices.to_numpy()
    )
    return word_sets, np.column_stack(
        [np.ones(len(word_counts)), np.log1p(word_counts)]
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_words: int,
) -> pa.Table:
    """Collect the sample's ``labels`` and ``words``, ordered deterministically by text hash."""
    label_aggs = [
        F.max(col(name).cast("boolean")).cast("double") for name in categories
    ]
    labelled = materialize(
        labels.groupBy("doc_id")
        .agg(F.array(*label_aggs).alias("labels"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled = sample_by_hash(labelled, "doc_id", max_examples)
    texts = (
        documents.select("doc_id", sanitized_text())
        .join(broadcast(sampled), "doc_id")
        .withColumn("draw", xxhash64("text"))
    )
    words = arrow_udf(_hash_distinct_words, "array<long>")("text").alias("words")
    examples = materialize(
        first_per_key(texts, ["draw"], ["doc_id"])
        .select("draw", "labels", words)
        .withColumn("size", size("words"))
    )
    sizes = (
        examples.select("draw", "size").orderBy("draw").limit(max_examples).toArrow()
    )
    hashes_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_words
    ]
    cutoff_hash = lit(int(hashes_in_budget[-1]) if len(hashes_in_budget) else None)
    return examples.filter(col("draw") <= cutoff_hash).toArrow().sort_by("draw")
