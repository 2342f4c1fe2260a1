"""Test that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from lossbook.llm import queries
from lossbook.llm.bin_search import (
    _apply_best_exchange,
    best_fit_decreasing,
    improve_packing,
)
from lossbook.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    packing_manifest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_extra_columns,
)
from tests.support import Rows, create_df, collect_rows, collect_values


def expected_pieces(
    tokenizer_name: str, texts: dict[int, str | None], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks)


def assert_contiguous_and_get_lengths(packed_rows: Rows) -> list[int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a " * 99, "a " * 100]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    chunks_df = chunk_documents(
        with_extra_columns(documents(spark, texts), "length"), path, capacity=100
    )
    expected = expected_pieces(name, dict(enumerate(texts)), 100)
    assert sorted(collect_values(chunks_df, *chunks_df.columns)) == expected


def test_sample_data_packs_into_minimum_number_of_sequences(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    packed_rows = collect_rows(queries.packed_documents(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces("word_bpe_49k.json", texts, 4096)
    ]
    lengths = assert_contiguous_and_get_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)


@pytest.mark.usefixtures("either_join")
def test_duplicate_rows_are_balanced_across_shards_and_all_packed(spark):
    rows = [(7, 30)] * 900 + [(None, 10)] * 300 + [(1, None), (2, 0), (3, 101)]
    chunks_df = with_extra_columns(
        create_df(spark, "doc_id long, length long", rows), "offset", "number"
    )
    packed_rows = collect_rows(
        pack_chunks(chunks_df, capacity=100, pieces_per_share=300)
    )
    assigned_rows = [row for row in packed_rows if row["sequence_id"] is not None]
    assert Counter((row["doc_id"], row["length"]) for row in packed_rows) == Counter(
        rows
    )
    assert {row["number"] for row in packed_rows} == {"mine"}
    assert (
        len(assigned_rows) == 1200
        and max(assert_contiguous_and_get_lengths(assigned_rows)) <= 100
    )
    assert len(assert_contiguous_and_get_lengths(assigned_rows)) <= 310
    assert (
        max(Counter(row["sequence_id"] >> 32 for row in assigned_rows).values()) < 320
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {
        0: "red green blue",
        1: None,
        2: "one two three four five six seven eight nine",
    }
    packed_df = pack_chunks(
        chunk_documents(documents(spark, texts.values()), capacity=8), capacity=8
    )
    actual = [
        (doc_id, row["token_ids"][4 * start : 4 * end])
        for row in collect_rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 8]
        )
    ]
    expected = expected_pieces("word_bpe_49k.json", texts, 8)
    assert sorted(actual) == sorted((chunk[0], chunk[4]) for chunk in expected)


def test_empty_input_produces_empty_manifest(spark):
    assert collect_rows(packing_manifest(documents(spark, []))) == []


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert improve_packing(initial_bins, 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize(
    ("low", "high"), [(1, 1000), (200, 450), (20, 100), (501, 600)]
)
def test_local_search_preserves_items_and_never_adds_bins(low, high):
    rng = random.Random(low)
    lengths = [rng.randint(low, high) for _ in range(600)]
    initial_bins = best_fit_decreasing(lengths, 1000)
    bins = improve_packing(initial_bins, 1000)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 1000
    assert (
        len(bins) < len(initial_bins) if low == 200 else len(bins) <= len(initial_bins)
    )


def test_local_search_continues_when_emptiest_bins_have_no_valid_exchange():
    lengths = [3_072] * 16 + [1_638] * 600 + [1_228] * 1_200
    initial_bins = best_fit_decreasing(lengths, 4_096)
    bins = improve_packing(initial_bins, 4_096)
    assert (len(initial_bins), len(bins)) == (716, 616)
    assert max(map(sum, bins)) <= 4_096
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )


def test_local_search_terminates_at_local_optimum():
    rng = random.Random(4)
    bins = improve_packing(
        best_fit_decreasing([rng.randint(200, 460) for _ in range(900)], 1_000), 1_000
    )
    pairs = combinations(sorted(bins, key=sum), 2)
    assert not any(
        _apply_best_exchange(target, source, 1_000) for source, target in pairs
    )
