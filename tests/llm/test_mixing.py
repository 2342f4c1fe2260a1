"""Tests that the source mix meets its targets and histogram sampling matches a sort by hash."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from lossbook.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    read_table_rows,
    with_extra_columns,
    tokenize_words,
)
from tests.support import create_df, collect_rows, collect_values

SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, words_by_source: dict[str | None, int]):
    sources = [
        source for source, words in words_by_source.items() for _ in range(words // 10)
    ]
    return create_df(
        spark, SCHEMA, [(i, source, "w " * 10) for i, source in enumerate(sources)]
    )


def build_default_plan(docs_df):
    sizes_df = mixing.measure_documents(docs_df)
    return mixing.plan_mix(sizes_df, mixing.rotating_weights(sizes_df))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Weights are 1, 2, 3, 1. Capping "b" pushes "a" over its cap; the other two split 1650 words.
    plan_df = build_default_plan(
        make_corpus(spark, {"Z": 2000, "a": 300, "b": 100, None: 450})
    )
    targets = dict(collect_values(plan_df, "source", "target"))
    assert targets == pytest.approx({"Z": 825, "a": 900, "b": 300, None: 825})


@pytest.mark.usefixtures("either_join")
def test_each_budget_selects_hash_ordered_prefix_closest_to_target(spark):
    rng = random.Random(3)
    sources = enumerate(["rare"] * 270 + [None] * 30)
    rows = [
        (i, source, rng.randrange(50), rng.getrandbits(60)) for i, source in sources
    ]
    # Hashes that differ only in their low bits force the search through every histogram level.
    rows += [(i, "hot", rng.randrange(1, 50), 2**59 + 3 * i) for i in range(300, 3000)]
    sizes_df = create_df(
        spark, "doc_id long, source string, size long, draw long", rows
    )
    weights_df = create_df(
        spark, "source string, weight int", [("hot", 9), ("rare", 1), ("rare", 1)]
    )
    plan_df = mixing.plan_mix(sizes_df, weights_df, {"small": 0.2, "large": 1.3})

    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in collect_rows(mixing.with_copies(sizes_df, plan_df).orderBy("draw")):
        groups[row["budget"], row["source"]].append(row)
        copies[row["doc_id"]][row["budget"]] = row["copies"]
    for (_, source), group in groups.items():
        target = group[0]["target"]
        prefix_sums = accumulate([row["size"] for row in group] * 3, initial=0)
        sampled_words = sum(row["size"] * row["copies"] for row in group)
        assert abs(sampled_words - target) == pytest.approx(
            min(abs(words - target) for words in prefix_sums)
        )
        assert (target == 0) == (source is None)
    assert len(copies) == 3000 and all(
        c["small"] <= c["large"] for c in copies.values()
    )


def test_sample_mix_is_close_to_targets_regardless_of_partitioning(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    rows = collect_rows(mix_df)
    sample = read_table_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(tokenize_words(row["text"])) for row in sample}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
    assert {row["copies"] for row in rows} <= {0, 1, 2, 3}

    repartitioned_df = queries.read_corpus_table(
        spark, sample_dir, "documents"
    ).repartition(5)
    sampled_df = mixing.sample_mix(
        repartitioned_df, build_default_plan(repartitioned_df)
    )
    assert Counter(collect_values(sampled_df, "doc_id")) == +Counter(
        {r["doc_id"]: r["copies"] for r in rows}
    )
    assert not uses_python_workers(mix_df) and not uses_python_workers(sampled_df)


def test_single_source_samples_every_row_once(spark):
    rows = [(i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "same")
    ] * 3
    docs_df = with_extra_columns(
        create_df(spark, SCHEMA, rows), "draw", "copies", "target", "budget"
    )
    sampled_df = mixing.sample_mix(docs_df, build_default_plan(docs_df))
    assert sampled_df.columns == docs_df.columns
    assert sorted(map(repr, collect_rows(sampled_df))) == sorted(
        map(repr, collect_rows(docs_df))
    )


def test_corpus_without_words_produces_empty_sample(spark):
    docs_df = create_df(spark, SCHEMA, [(1, "a", None), (2, "b", " ")])
    for df in (docs_df, docs_df.filter(lit(False))):
        assert collect_rows(mixing.sample_mix(df, build_default_plan(df))) == []
