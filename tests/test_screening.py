"""Tests that prefiltering by key preserves all rows and yields few false positives."""

import pytest

from lossbook.operators.dedupe import split_duplicate_candidates
from lossbook.operators.screening import split_by_bloom_filter
from tests.support import create_df, collect_values


@pytest.mark.parametrize("wanted", [[], [None], [None, 7, 7, *range(0, 9_000, 10)]])
def test_bloom_filter_split_finds_all_matches_without_shuffling_unmatched_rows(
    spark, wanted
):
    ids = [None, *range(5_000)]
    df = create_df(spark, "id long", zip(ids))
    keys_df = create_df(spark, "id int", zip(wanted))
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")

    matching_ids = set(ids) & set(wanted)
    candidate_ids = collect_values(candidates_df, "id")
    assert (
        matching_ids <= set(candidate_ids)
        and len(candidate_ids) <= len(matching_ids) + 5
    )
    assert sorted(
        candidate_ids + collect_values(unmatched_df, "id"), key=str
    ) == sorted(ids, key=str)
    assert (
        "partitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_candidates_include_all_rows_with_duplicate_keys(spark):
    df = create_df(
        spark,
        "id string, n int",
        zip(["a", None, "b", "a", None], range(5), strict=True),
    )
    candidates_df, unique_df = split_duplicate_candidates(df, "id")
    assert sorted(collect_values(candidates_df, "n")) == [0, 1, 3, 4]
    assert collect_values(unique_df, "id", "n") == [("b", 2)]
