"""Test the toxicity classifier chain on held-out documents. The offensive words are made up."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lossbook.llm import logistic, queries, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_extra_columns,
)
from tests.support import create_df, collect_rows, collect_values

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
LABEL_CHAIN = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    """Train a classifier chain, leaving ``toxic`` null for texts containing the second insult."""
    rng = random.Random(10)
    texts, labels = [], []
    for doc_id in range(900):
        insult = rng.choice(["grobnik", "snarfle", None, None, None])
        threat = rng.choice(["thwack", None, None, None])
        texts.append(" ".join([*random_words(rng, 30), insult or "", threat or ""]))
        toxic = None if insult == "snarfle" else int(bool(insult or threat))
        labels.append((doc_id, int(bool(insult)), int(bool(threat)), toxic))
    labels += [(None, 1, 1, 1), (5_000, 1, 1, 1), *labels[:9]]
    corpus_df = with_extra_columns(documents(spark, texts), "labels", "draw")
    return toxicity.train_chain(
        corpus_df.union(corpus_df), create_df(spark, LABELS_SCHEMA, labels), LABEL_CHAIN
    )


def test_downstream_model_uses_upstream_predictions(spark, chain):
    texts = ["w1 w2 w3", "w1 Grobnik!", "w1 thwack", "w1 snarfle"]
    texts = [f"{text} {' '.join(random_words(random.Random(0), 30))}" for text in texts]
    predictions_df = toxicity.classify(documents(spark, texts), chain, reject=["toxic"])
    assert collect_values(predictions_df, "is_toxic") == [False, True, True, True]
    assert [p > 0.5 for p in collect_values(predictions_df, "threat_probability")] == [
        False,
        False,
        True,
        False,
    ]


def test_save_and_load_preserves_predictions(spark, chain, tmp_path):
    toxicity.save_chain(spark, chain, str(tmp_path / "chain"))
    loaded_chain = toxicity.load_chain(spark, str(tmp_path / "chain"))
    df = documents(spark, ["w1 w2", "w1 grobnik", "thwack", None])
    assert collect_rows(toxicity.classify(df, loaded_chain)) == collect_rows(
        toxicity.classify(df, chain)
    )


def test_drop_toxic_keeps_edge_case_rows_and_detects_trailing_insult(spark, chain):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "w1"), (3, "one")]
    df = create_df(
        spark,
        "doc_id long, text string",
        [*clean_rows, (99, "w1 " * 100_000 + "grobnik")],
    )
    df = with_extra_columns(df, "scores", "is_toxic")
    filtered_df = toxicity.drop_toxic(df, chain)
    assert filtered_df.columns == df.columns
    assert collect_values(filtered_df, "doc_id", "text", "is_toxic") == [
        (*row, "mine") for row in clean_rows
    ]
    assert collect_rows(toxicity.drop_toxic(df.limit(0), chain)) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, None, None, None)], [(0, 0, 0, 0), (1, 0, 0, 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    corpus_df = documents(spark, ["a b", None])
    chain = toxicity.train_chain(
        corpus_df, create_df(spark, LABELS_SCHEMA, labels), LABEL_CHAIN
    )
    assert collect_values(toxicity.classify(corpus_df, chain), "is_toxic") == [
        False,
        False,
    ]


def test_out_of_fold_predictions_do_not_leak_labels():
    # The only word feature perfectly predicts the label, but occurs only in fold 0.
    fold_ids = np.arange(200) % 2
    labels = (np.arange(200) % 10 == 0).astype(float)
    positive_idx = np.flatnonzero(labels)
    word_sets = logistic.WordSets(
        np.array([42]), positive_idx, np.zeros_like(positive_idx)
    )
    dense = np.ones((200, 1))
    assert (
        logistic.fit(word_sets, dense, labels)
        .probabilities(word_sets, dense)[positive_idx]
        .min()
        > 0.8
    )
    assert (
        toxicity.predict_out_of_fold(word_sets, dense, labels, fold_ids)[
            positive_idx
        ].max()
        < 0.2
    )


@pytest.mark.parametrize(("words", "texts_each"), [(10, 2), (2_500, 4)])
def test_fit_keeps_all_predictive_words_even_if_rare_or_numerous(words, texts_each):
    positive_idx = np.arange(words * texts_each)
    labels = (np.arange(10 * len(positive_idx)) < len(positive_idx)).astype(float)
    word_sets = logistic.WordSets(
        np.arange(words) << 40, positive_idx, positive_idx % words
    )
    dense = np.ones((len(labels), 1))
    model = logistic.fit(word_sets, dense, labels)
    assert len(model.words) == words
    assert ((model.probabilities(word_sets, dense) > 0.5) == labels).all()


def test_generalizes_from_rare_insults_with_shared_stem(spark):
    rng = random.Random(3)
    insults = [f"grobnik{suffix}" for suffix in "abcdefgh"] + [""] * 200
    corpus_df = documents(
        spark, [" ".join([*random_words(rng, 30), insult]) for insult in insults]
    )
    labels_df = create_df(
        spark, "doc_id long, toxic boolean", enumerate(map(bool, insults))
    )
    chain = toxicity.train_chain(corpus_df, labels_df, ["toxic"])
    unseen_df = documents(
        spark,
        [" ".join([*random_words(rng, 30), word]) for word in ("grobnikz", "garden")],
    )
    assert collect_values(toxicity.classify(unseen_df, chain), "is_toxic") == [
        True,
        False,
    ]


def test_held_out_precision_and_recall_on_sample_data(spark, large_sample_dir):
    corpus_df = queries.read_corpus_table(spark, large_sample_dir, "documents")
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    is_held_out = xxhash64("text") % 4 == 0
    chain = toxicity.train_chain(
        corpus_df.filter(~is_held_out), labels_df, queries.LABEL_CHAIN
    )
    held_out_df = corpus_df.filter(is_held_out).join(labels_df, "doc_id")
    outcomes = collect_values(
        toxicity.classify(held_out_df, chain, ["toxic"]), "toxic", "is_toxic"
    )
    tp, fn, fp = map(outcomes.count, [(1, True), (1, False), (0, True)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.97


def test_classifies_every_sample_document(spark, sample_dir):
    predictions_df = queries.document_toxicity(spark, sample_dir)
    doc_ids = collect_values(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert sorted(collect_values(predictions_df, "doc_id")) == sorted(doc_ids)
