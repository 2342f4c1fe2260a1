"""Tests that fingerprints behave like multisets of paragraphs."""

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from lossbook.llm import fingerprints as fp
from lossbook.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    uses_python_workers,
)
from tests.support import create_df, collect_rows, collect_values


def compute_hex_fingerprints(spark, texts):
    hex_col = fp.to_hex(fp.fingerprint(col("text")))
    return collect_values(
        documents(spark, texts).select(hex_col.alias("digits")), "digits"
    )


def compute_similarities(spark, pairs):
    fingerprints_df = create_df(spark, "a string, b string", pairs).select(
        *[fp.fingerprint(col(name)).alias(name) for name in "ab"]
    )
    return collect_values(
        fingerprints_df.select(
            fp.estimate_similarity(col("a"), col("b")).alias("near")
        ),
        "near",
    )


def test_fingerprint_ignores_paragraph_order_and_blank_lines_but_not_duplicates(spark):
    assert (
        len(
            set(
                compute_hex_fingerprints(
                    spark, ["a\nb\nb", "b\r\n\r\na\nb\n", "b\nb\na"]
                )
            )
        )
        == 1
    )
    assert (
        len(
            set(
                compute_hex_fingerprints(
                    spark, ["a\nb", "a\nb\nb", "a\na\nb", "a b", "A\nb", "b"]
                )
            )
        )
        == 6
    )


def test_edge_case_texts_have_fixed_width_fingerprints(spark):
    digests = compute_hex_fingerprints(spark, [*EDGE_CASE_TEXTS, "line\n" * 65_536])
    assert digests[0] == digests[1] == "0" * 8 * fp.LANES
    assert len(set(digests)) == len(digests) - 1 and set(map(len, digests)) == {
        8 * fp.LANES
    }


def test_adds_and_deletes_paragraphs_without_original_text(spark):
    stored_df = materialize(
        create_df(
            spark,
            "digits string",
            [(d,) for d in compute_hex_fingerprints(spark, ["a\nb\nc"])],
        )
    )
    updated_col = fp.delete(
        fp.add_paragraphs(fp.from_hex(col("digits")), lit("d\ne")), lit("b")
    )
    result_df = stored_df.select(fp.to_hex(updated_col).alias("digits"))
    assert collect_values(result_df, "digits") == compute_hex_fingerprints(
        spark, ["a\nc\nd\ne"]
    )
    assert not uses_python_workers(result_df)


def test_merged_fingerprint_matches_fingerprint_of_all_paragraphs(spark):
    fingerprints_df = documents(spark, ["a\nb", None, "c", "c"]).select(
        fp.fingerprint(col("text"))
    )
    merged_col = fp.to_hex(fp.merge_fingerprints(col("vector"))).alias("digits")
    for df, text in ((fingerprints_df, "c\nb\na\nc"), (fingerprints_df.limit(0), "")):
        assert collect_values(
            df.toDF("vector").agg(merged_col), "digits"
        ) == compute_hex_fingerprints(spark, [text])


@pytest.mark.parametrize("shared", [0, 5, 10, 18])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    rng = random.Random(shared)
    pairs = []
    for _ in range(60):
        lines = [" ".join(random_words(rng, 20)) for _ in range(40 - shared)]
        pairs.append(("\n".join(lines[:20]), "\n".join(lines[-20:])))
    assert mean(compute_similarities(spark, pairs)) == pytest.approx(
        shared / 20, abs=0.08
    )


@pytest.mark.parametrize("stop", [". ", "\u3002", " "])
def test_similarity_is_half_for_paragraphs_sharing_first_half(spark, stop):
    rng = random.Random(3)
    pairs = []
    for _ in range(60):
        sentences = [" ".join(random_words(rng, 10)) for _ in range(90)]
        pairs.append(
            (stop.join(sentences[:60]), stop.join(sentences[:30] + sentences[60:]))
        )
    assert mean(compute_similarities(spark, pairs)) == pytest.approx(0.5, abs=0.08)


def test_sentence_order_within_paragraph_changes_fingerprint(spark):
    assert (
        len(set(compute_hex_fingerprints(spark, ["a. b.", "b. a.", "a.\nb.", "a! b."])))
        == 4
    )


def test_similarity_edge_cases(spark):
    assert compute_similarities(spark, [(None, ""), ("a\nb", "b\na"), ("", "a")]) == [
        1.0,
        1.0,
        0.0,
    ]
    assert collect_rows(documents(spark, []).select(fp.fingerprint(col("text")))) == []
