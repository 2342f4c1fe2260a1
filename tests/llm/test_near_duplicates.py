"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm import near_duplicates, queries, sql
from lossbook.llm.columns import ROW_STRUCT_COLUMN
from lossbook.llm.components import star_components
from lossbook.llm.minhash import MinHash
from lossbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lossbook.operators.lookup import BROADCAST_LIMIT_SETTING
from lossbook.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    run_corpus_sql,
    with_extra_columns,
    tokenize_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    collect_values,
)


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    group_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def found(spark, texts, **options) -> list[tuple]:
    result_df = find_near_duplicates(
        with_extra_columns(documents(spark, texts), "node", "digest"), **options
    )
    return sorted(collect_values(result_df, *result_df.columns))


@pytest.mark.usefixtures("either_join")
def test_groups_near_threshold_match_brute_force_with_small_blocks(spark):
    rng = random.Random(11)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    chain_words = random_words(rng, 400)
    at_threshold = random_words(rng, 45)
    variants = [
        [word if rng.random() > 0.03 else f"x{i}" for word in base] for i in range(90)
    ]
    shared_passage_docs = [
        passage + random_words(rng, rng.randrange(7, 30)) for _ in range(90)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    # A Jaccard similarity of 30/40 exactly meets the threshold; 29/39 falls just below it.
    below_threshold = random_words(rng, 43)
    boundary_docs = [
        at_threshold[:34],
        at_threshold[:44],
        below_threshold[:33],
        below_threshold,
    ]
    texts = [
        " ".join(words)
        for words in variants + shared_passage_docs + chain + boundary_docs
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo\n",
        "\u00c9 a",
        "\u00e9 a",
    ]
    rng.shuffle(texts)
    assert found(spark, texts, block_texts=16) == brute_force_deduplicate(texts)


def test_work_is_linear_for_many_near_duplicates_and_shared_passages(spark):
    rng = random.Random(12)
    base = random_words(rng, 100)
    passage = random_words(rng, 60)
    variants = [[*base, f"x{i}"] for i in range(1_500)]
    shared_passage_docs = [passage + random_words(rng, 110) for _ in range(1_500)]
    tile_sizes = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(candidates_df, *args):
        tile_sizes.extend(
            collect_values(candidates_df.groupBy("tile").count(), "count")
        )
        return original_confirm(candidates_df, *args)

    with patch.object(near_duplicates, "_confirm", confirm_spy):
        rows = found(
            spark,
            [" ".join(words) for words in variants + shared_passage_docs],
            block_texts=100,
        )
    assert [row[2] for row in rows] == [0] * 1_500 + list(range(1_500, 3_000))
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3_000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (7, "a  b"),
        (7, "c"),
        (None, "d"),
        (None, "d"),
    ]
    rows += [(8, None), (9, "")]
    corpus_df = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "digest", "component"
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    expected = [(5, "a b"), (7, "c"), (8, None), (9, ""), (None, "d")]
    assert sorted(collect_values(deduped_df, "doc_id", "text"), key=repr) == expected


def test_empty_corpus_produces_no_groups(spark):
    assert found(spark, []) == []


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, sample_dir)), expected
    )
    assert not all(row["kept"] for row in expected)


def test_minhash_match_rate_is_consistent_with_independent_hashes():
    rng, minhash = random.Random(13), MinHash()
    pairs = [
        (words[:34], words) for words in (random_words(rng, 44) for _ in range(1_000))
    ]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    signatures = minhash.signatures(*minhash.shingle_sets(texts))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.005)
    assert match_rates.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 128), rel=0.1)


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(14)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:])) + [(999, leaf) for leaf in range(100, 400)]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(200)]
    edges_df = create_df(
        spark, "node long, target long", [*edges, *edges, (800, 800), (801, None)]
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = collect_values(star_components(edges_df), "node", "component")
    assert sorted(components) == sorted(expected.items())


@pytest.mark.parametrize("copies", [2, 5_000])
def test_deduplication_shuffles_corpus_once_when_groups_exceed_broadcast_limit(
    spark, copies
):
    corpus_df = materialize(documents(spark, ["same"] * copies + ["other", None]))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        deduped_df = drop_near_duplicates(corpus_df)
        assert sorted(row["doc_id"] for row in deduped_df.collect()) == [
            0,
            copies,
            copies + 1,
        ]
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert f"ReusedExchange [{ROW_STRUCT_COLUMN}#" in plan


def test_keeps_null_id_row_only_when_group_has_no_non_null_id(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (4, "b"), (4, "b")]
    deduped_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", rows)
    )
    assert collect_values(deduped_df.orderBy("text"), "doc_id", "text") == [
        (None, "a"),
        (4, "b"),
    ]
