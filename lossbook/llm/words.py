"""Utilities for processing texts as dictionary-encoded word arrays within tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossbook.llm.memory import release_memory

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 * 2**20

_WORDS_PER_PART = 50_000

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each.

    Working memory is released after the last slice has been processed.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for start, end in run_groups(offsets, slice_bytes):
            yield batch.slice(start, end - start)
    release_memory()


def split_words(texts: pa.Array) -> EncodedTexts:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_groups(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive runs whose lengths sum to about ``target_size``."""
    group_starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*group_starts, len(offsets) - 1])


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given runs, concatenated in run order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each run, returning 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


class WordCache:
    """Memoizes an expensive per-word function, clearing the cache when it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.large_string()), "value": compute([])}
        )

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it only on a cache miss."""
        words = distinct_words.cast(pa.large_string())
        cache = self._known
        matches = pc.index_in(cache["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._remember(pa.record_batch({"word": new_words, "value": new_values}))

        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        cached_values = cache["value"].filter(matches.is_valid())
        return pa.concat_arrays([*cached_values.chunks, new_values]).take(order)

    def _remember(self, new_batch: pa.RecordBatch) -> None:
        is_full = self._known.nbytes > self._max_bytes
        batches = [] if is_full else self._known.to_batches()
        # Merge small batches to keep the batch count low without copying the entire cache.
        if batches and batches[-1].num_rows < _WORDS_PER_PART:
            new_batch = pa.concat_batches([batches.pop(), new_batch])
        self._known = pa.Table.from_batches([*batches, new_batch])
