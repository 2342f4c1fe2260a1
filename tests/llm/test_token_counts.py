"""Test that token counts match the ``tokenizers`` library."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lossbook.llm import queries
from lossbook.llm.token_counts import TokenCounter, count_merges, count_tokens
from lossbook.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_extra_columns,
)
from tests.support import create_df, collect_rows, collect_values


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(tokenizer_name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(chr(rng.randrange(0x2100)) for _ in range(300)) for _ in range(50)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    counts_df = count_tokens(
        with_extra_columns(documents(spark, texts), "n_tokens"),
        get_tokenizer_path(name),
    )
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            byte_counts,
            reference_token_counts(name, texts),
            strict=True,
        )
    )
    assert (
        sorted(collect_values(counts_df, "doc_id", "n_bytes", "n_tokens")) == expected
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    sample_rows = read_table_rows(sample_dir, "documents")
    counts = reference_token_counts(
        "word_bpe_49k.json", [row["text"] for row in sample_rows]
    )
    result_df = queries.document_token_counts(spark, sample_dir)
    assert sorted(
        collect_values(result_df, "doc_id", "n_tokens", "over_limit")
    ) == sorted(
        (row["doc_id"], count, count > 2048)
        for row, count in zip(sample_rows, counts, strict=True)
    )


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    df = create_df(
        spark, "doc_id long, text string", [(None, "a b"), (7, "a"), (7, "a")]
    )
    assert collect_values(count_tokens(df), "doc_id", "n_tokens") == [
        (None, 2),
        (7, 1),
        (7, 1),
    ]
    assert collect_rows(count_tokens(df.limit(0))) == []


def test_heap_merge_count_matches_naive_scan():
    def count_merges_naive(symbols: list[str]) -> int:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]
        if not candidates:
            return 0
        _, i = min(candidates)
        return 1 + count_merges_naive(
            [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        )

    rng = random.Random(2)
    for _ in range(300):
        vocab, ranks = ["a", "b"], {}
        for rank in rng.sample(range(8), 8):
            pair = rng.choice(vocab), rng.choice(vocab)
            ranks[pair] = rank
            vocab.append("".join(pair))
        word = rng.choices("ab", k=rng.randrange(14))
        assert count_merges(word, ranks) == count_merges_naive(word)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(json.dumps(config))


@pytest.mark.parametrize(("max_bytes", "computed"), [(2**20, 4), (1, 5)])
def test_word_cache_is_correct_with_and_without_eviction(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words: list[str]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, max_bytes)
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "dddd", "ccc"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert len(cache_misses) == computed
