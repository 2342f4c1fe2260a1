"""Tests that the language model is normalized, learns word order and counts tokens exactly."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit

from lossbook.llm import language_model as lm
from lossbook.llm import queries
from lossbook.llm.maxent import ENDINGS, MaxEnt, ModelShape
from lossbook.sources.scratch import scratch_path, scratch_scope
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_extra_columns,
    tokenize_words,
)
from tests.support import (
    Rows,
    assert_same_rows,
    create_df,
    collect_rows,
    collect_values,
)


def compute_expected_scores(rows: list[tuple[int | None, str | None]]) -> Rows:
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    docs = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total = counts.total()
    normalizer = total + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / normalizer) for token in tokens
            ),
        }
        for doc_id, tokens in docs
    ]


def train_and_score(docs_df):
    blocks_df = lm.encode(docs_df, lm.is_default_holdout(col("doc_id")))
    return lm.score(blocks_df, lm.train(blocks_df))


def test_sample_scores_have_exact_counts_and_beat_unigram_baseline(spark, sample_dir):
    scores = collect_rows(queries.language_model_scores(spark, sample_dir))
    held_out = [row for row in scores if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.2
    assert all(row.pop("score") < 0 for row in scores)
    sample = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(scores, compute_expected_scores(sample))


@pytest.mark.parametrize(
    "rows",
    [
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one unseen"), (-5, "\n\n")],
        [(None, "nothing to learn from")],
        [(1, None)],
        [],
    ],
)
def test_edge_case_corpora_have_finite_scores(spark, rows):
    corpus_df = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "held_out", "block"
    )
    scores = collect_rows(train_and_score(corpus_df))
    assert all(-math.inf < row.pop("score") < 0 for row in scores)
    assert_same_rows(scores, compute_expected_scores(rows))


@pytest.mark.parametrize("distance", [1, 3])
def test_unseen_text_scores_higher_with_training_word_order(spark, distance):
    rng = random.Random(distance)

    def generate_patterned_words() -> list[str]:
        word_ids = [rng.randrange(20) for _ in range(distance)]
        while len(word_ids) < 200:
            word_ids.append((word_ids[-distance] + rng.choice([1, 2])) % 20)
        return [f"w{word_id}" for word_id in word_ids]

    corpus_df = documents(
        spark, [" ".join(generate_patterned_words()) for _ in range(1_000)]
    )
    model = lm.train(lm.encode(corpus_df, lit(False)))
    words = generate_patterned_words()
    eval_df = documents(
        spark, [" ".join(words), " ".join(rng.sample(words, len(words)))]
    )
    scores_df = lm.score(lm.encode(eval_df, lit(True)), model).orderBy("doc_id")
    (ordered_score, baseline), (shuffled_score, shuffled_baseline) = collect_values(
        scores_df, "score", "base_score"
    )
    assert baseline == pytest.approx(shuffled_baseline)
    assert ordered_score > baseline / 2 and shuffled_score < baseline


def test_saved_model_gives_same_scores_after_training_data_is_deleted(spark, tmp_path):
    shape = ModelShape(table_bits=10, templates=((1,), (2,)))
    model_dir = str(tmp_path / "model")
    eval_df = lm.encode(documents(spark, ["a b c", "c unseen a", None]), lit(True))
    with scratch_scope(spark):
        model = lm.train(
            lm.encode(documents(spark, ["a b c " * 50]), lit(False)), shape
        )
        expected = collect_rows(lm.score(eval_df, model))
        lm.save_model(model, model_dir)
    loaded_model = lm.load_model(spark, model_dir)
    assert loaded_model.maxent.shape == shape
    assert_same_rows(collect_rows(lm.score(eval_df, loaded_model)), expected)


def test_training_rounds_do_not_leak_weight_copies(spark):
    corpus_df = documents(spark, ["a b c", "b c a"] * 20)
    sc = spark.sparkContext
    weight_bytes = 4 * ModelShape().width * 2 ** ModelShape().table_bits
    with scratch_scope(spark), patch.object(
        sc, "broadcast", wraps=sc.broadcast
    ) as broadcast_spy:
        blocks_df = lm.encode(corpus_df, lit(False), rounds=1)
        assert (
            len(collect_rows(lm.score(blocks_df, lm.train(blocks_df, epochs=3)))) == 40
        )
        files = Path(scratch_path(spark, "unused").removeprefix("file:")).parent.rglob(
            "*"
        )
        assert broadcast_spy.call_count == 0
        assert sum(file.stat().st_size for file in files) < 1.5 * weight_bytes


def test_scores_are_unchanged_with_remote_scratch_storage(spark):
    corpus_df = documents(spark, ["a b c", "b c a"] * 20).coalesce(1)
    with patch.object(lm, "scratch_path", return_value="hdfs://made-up/arrays"):
        broadcast_scores = collect_rows(train_and_score(corpus_df))
    assert_same_rows(broadcast_scores, collect_rows(train_and_score(corpus_df)))


def test_serialized_model_does_not_depend_on_sources_package(spark):
    model = MaxEnt.untrained(ModelShape(table_bits=4), np.array([1]), np.array([1]))
    assert b"lossbook.sources" not in cloudpickle.dumps(lm._share_model(spark, model))


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    frequent_words = " ".join(f"w{word_id}" for word_id in range(1_500))
    corpus_df = documents(
        spark, [frequent_words] * 40 + ["nation station", "lotion potion"] * 30
    )
    model = lm.train(lm.encode(corpus_df, lit(False)))
    eval_df = documents(spark, ["nation station", "lotion station", "nation potion"])
    scores_df = lm.score(lm.encode(eval_df, lit(True)), model).orderBy("doc_id")
    seen_score, other_context_score, other_target_score = collect_values(
        scores_df, "score"
    )
    assert seen_score > max(other_context_score, other_target_score) + 0.5
    assert sorted(collect_values(model.vocabulary, "rank")) == list(range(1_505))


def test_vocabulary_ranks_are_exact_without_full_ordered_scan(spark):
    texts = [
        " ".join(f"w{word_id}" for word_id in range(size))
        for size in (20_000, 3_000, 40, 1)
    ]
    blocks_df = lm.encode(documents(spark, texts), lit(False), rounds=1)
    with patch.object(lm, "scan_in_order", wraps=lm.scan_in_order) as scan_spy:
        vocabulary_df = lm._build_vocabulary(blocks_df).orderBy(desc("count"), "word")
    assert collect_values(vocabulary_df, "rank") == list(range(20_001))
    assert scan_spy.call_args.args[0].count() < 1_000


def test_banded_vocabulary_join_assigns_correct_ranks(spark):
    texts = [
        " ".join(f"w{word_id}" for word_id in range(0, 30_000, step))
        for step in (1, 2, 3)
    ]
    blocks_df = lm.encode(documents(spark, texts), col("text").startswith("w0 w1 "))
    with patch.object(lm, "_BAND_WORDS", 500):
        banded_df = lm._split_into_bands(blocks_df, lm._band_bits(blocks_df))
        vocabulary_df = lm._build_vocabulary(blocks_df)
        ranked_blocks = collect_rows(lm._with_ranks(blocks_df, vocabulary_df))
    band_sizes_df = banded_df.groupBy("band").agg(
        F.sum(length("words") / 8).alias("words")
    )
    assert (
        banded_df.count() < 1_000
        and max(collect_values(band_sizes_df, "words")) < 2 * 500
    )

    rank_by_word = dict(collect_values(vocabulary_df, "word", "rank"))
    assert Counter(collect_values(vocabulary_df, "count")) == {1: 15_000, 2: 5_001}
    assert sum(sum(block["word_counts"]) for block in ranked_blocks) == 55_000
    for block in ranked_blocks:
        words = np.frombuffer(block["words"], "<i8").tolist()
        ranks = lm._decompress(block["ranks"], "<i8", len(words)).tolist()
        assert ranks == [rank_by_word.get(word, -1) for word in words]


def test_training_fetches_no_more_weights_than_scoring():
    fetch_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            fetch_sizes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    model = MaxEnt.untrained(
        ModelShape(table_bits=12), np.array([1]), np.array([2_000])
    )
    model.weights = model.weights.view(SpyArray)
    ranks = np.arange(2_000)
    tokens = np.random.default_rng(8).integers(0, 2_000, 10_000)
    model_inputs = ranks, ranks, tokens, np.arange(model.shape.history, len(tokens))
    model.log_probabilities(*model_inputs)
    scoring_fetches = sum(fetch_sizes)
    model.learn(*model_inputs)
    assert sum(fetch_sizes) == 2 * scoring_fetches > 0


@pytest.mark.parametrize("table_bits", [4, 14])
def test_gradient_step_matches_sequential_updates(table_bits):
    class ReferenceMaxEnt(MaxEnt):
        def _step(self, row_indices, fetched_weights, error):
            for indices in row_indices:
                prior_visits = self.visits[indices]
                np.add.at(self.visits, indices, 1)
                batch_visits = self.visits[indices] - prior_visits
                step_size = 1 / (
                    self.shape.damping
                    + 2 * prior_visits / self.shape.width
                    + batch_visits / 2
                )
                np.add.at(
                    self.weights, indices, step_size.astype(np.float32)[:, None] * error
                )

    shape = ModelShape(table_bits=table_bits)
    ranks = np.arange(5_000)
    histogram = np.unique(len(ranks) // (ranks + 1), return_counts=True)
    tokens = np.random.default_rng(9).zipf(1.2, 10_000) % len(ranks)
    optimized = MaxEnt.untrained(shape, *histogram)
    reference = ReferenceMaxEnt.untrained(shape, *histogram)
    for model in (optimized, reference):
        model.learn(ranks, ranks, tokens, np.arange(shape.history, len(tokens)))
    assert optimized.weights.any() and np.array_equal(
        optimized.weights, reference.weights
    )
    assert np.array_equal(optimized.visits, reference.visits)


def test_weight_deltas_are_compressed_losslessly():
    rng = np.random.default_rng(7)
    width = ModelShape().width
    visits = rng.poisson(20, 1_024).astype(np.float32)
    delta = rng.normal(0, 0.05, (len(visits), width)).astype(np.float16)
    packed = lm._pack_deltas({3: (visits, delta)})
    ((shard, unpacked_visits, unpacked_delta),) = lm._unpack_deltas([packed], width)
    assert shard == 3 and unpacked_visits.tolist() == visits.tolist()
    assert unpacked_delta.tobytes() == delta.tobytes()
    assert packed.nbytes < 0.9 * (visits.nbytes + delta.nbytes)


@pytest.mark.parametrize("size", [0, 50, 50_000])
def test_probabilities_sum_to_one_before_and_after_training(size):
    shape = ModelShape()
    counts = size // np.arange(1, size + 1)
    model = MaxEnt.untrained(shape, *np.unique(counts, return_counts=True))
    ranks = np.arange(size + ENDINGS)
    tokens = np.random.default_rng(6).integers(0, size + 30, 20_000)
    continuations = np.column_stack(
        [np.tile(tokens[:3], (len(ranks), 1)), ranks]
    ).ravel()

    def predict_probabilities() -> np.ndarray:
        return np.exp(
            model.log_probabilities(ranks, ranks, continuations, 4 * ranks + 3)
        )

    smoothed_counts = np.append(counts, np.zeros(ENDINGS)) + 0.1
    assert predict_probabilities() == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-4
    )
    model.learn(ranks, ranks, tokens, np.arange(shape.history, len(tokens)))
    assert model.weights.any()
    assert predict_probabilities().sum() == pytest.approx(1)
