"""Test multi-index nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from lossbook.llm import neighbours, queries
from lossbook.sources.scratch import scratch_scope
from tests.llm.support import read_table_rows, with_extra_columns
from tests.support import create_df, collect_values

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-math.sumprod(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def search_neighbours(
    df, k: int, num_candidates: int | None = None, **index_options
) -> list[tuple]:
    vectors_df = neighbours.get_valid_vectors(df)
    index = neighbours.build_index(vectors_df, **index_options)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    num_candidates = num_candidates or neighbours.calibrate(index, query_df, k)
    result_df = neighbours.search(index, query_df, k, num_candidates)
    return sorted(collect_values(result_df, *result_df.columns))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_and_scores_on_sample_data(spark, large_sample_dir):
    vectors = {
        r["vec_id"]: r["embedding"]
        for r in read_table_rows(large_sample_dir, "embeddings")
    }
    result_df = queries.nearest_embeddings(spark, large_sample_dir)
    actual = collect_values(result_df, *result_df.columns)
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert len(actual) == len(expected) and 0.95 <= recall(actual, expected) < 1
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_clustered_vectors_need_few_candidates_for_held_out_queries(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 6_000)] + rng.normal(
        0, 0.2, (6_000, 16)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = neighbours.get_valid_vectors(create_df(spark, SCHEMA, vectors.items()))
    index = neighbours.build_index(vectors_df, sample_rows=1_000, shard_rows=500)
    num_candidates = neighbours.calibrate(
        index, vectors_df.filter("vec_id % 2 = 1"), 10
    )
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, num_candidates
    )
    expected = brute_force_knn(vectors, range(0, 6_000, 50), 10)
    assert (
        num_candidates < 1_500
        and recall(collect_values(result_df, *result_df.columns), expected) >= 0.9
    )


def test_exhaustive_search_is_exact_with_skewed_cell(spark):
    points = np.random.default_rng(8).integers(1, 9, (600, 5)) * [1, -1, 1, 1, -1]
    points[::3] = [9, -9, 9, 9, -9]
    vectors = dict(enumerate(points.astype(float).tolist()))
    df = create_df(spark, SCHEMA, vectors.items())
    assert search_neighbours(df, 7, 600, shard_rows=50) == brute_force_knn(
        vectors, range(0, 600, 20), 7
    )
    index = neighbours.build_index(neighbours.get_valid_vectors(df), shard_rows=50)
    assert max(collect_values(index.entries.groupBy("shard").count(), "count")) < 80


def test_saved_index_is_searchable_without_source_vectors(spark, tmp_path):
    points = np.random.default_rng(11).integers(1, 9, (200, 4)).astype(float)
    vectors = dict(enumerate(points.tolist()))
    index_dir = str(tmp_path / "index")
    with scratch_scope(spark):
        vectors_df = neighbours.get_valid_vectors(
            create_df(spark, SCHEMA, vectors.items())
        )
        neighbours.save_index(
            neighbours.build_index(vectors_df, shard_rows=50), index_dir
        )
    query_df = create_df(spark, "vec_id long, vector array<double>", [(0, vectors[0])])
    result_df = neighbours.search(
        neighbours.load_index(spark, index_dir), query_df, 5, len(vectors)
    )
    assert sorted(collect_values(result_df, *result_df.columns)) == brute_force_knn(
        vectors, [0], 5
    )


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
        (2, [4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = (
        valid_rows
        + [(20 * i, v) for i, v in enumerate(invalid_vectors, 1)]
        + [(None, [9.0, 9.0])]
    )
    actual = search_neighbours(
        with_extra_columns(create_df(spark, SCHEMA, rows), "vector", "cell"), 20
    )
    assert actual == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_empty_without_queries_or_candidates(spark, rows):
    assert search_neighbours(create_df(spark, SCHEMA, rows), 20) == []


def test_walk_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(9)
    quantizer = neighbours.Quantizer(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    distances = np.add.outer(*quantizer.distances(query)).ravel()
    assert list(quantizer.walk(query)) == np.argsort(distances).tolist()
