"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as a linked list of symbols. The lowest-ranked adjacent pair is popped from a heap
and merged until no ranked pair remains. The token count is the initial symbols minus the merges.
"""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lossbook.llm.columns import sanitized_text
from lossbook.llm.tokenizer import (
    drops_white_space,
    load,
    distribute_tokenizer,
    unsplit,
)
from lossbook.llm.words import WordCache, run_sums, split_words, text_slices

# Model options under which the token count is not simply symbols minus merges.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library for a byte-level BPE file, with no inserted tokens,
    truncation or padding; a special token in the text counts as one token. Null text counts as
    empty, and null or duplicate ids are passed through.
    """
    get_counter = distribute_tokenizer(
        documents.sparkSession, tokenizer_path, TokenCounter
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": get_counter().count(batch["text"]),
                }
            )

    texts = documents.select("doc_id", sanitized_text())
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, lowest rank first and leftmost first on ties."""
    # Empty strings act as sentinels at both ends and as tombstones for merged symbols.
    nodes = ["", *symbols, ""]
    prev_links = list(range(-1, len(nodes) - 1))
    next_links = list(range(1, len(nodes) + 1))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)), 1)
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((nodes[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, nodes[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens with :func:`count_merges`; ``tokenizers`` only normalizes and pre-tokenizes."""

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        _validate_bpe_settings(settings)
        model = settings["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = load(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if settings["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split = split_words if drops_white_space(tokenizer) else unsplit
        self._counts_of = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = self._split(texts)
        return run_sums(
            self._counts_of(words.vocabulary).to_numpy()[words.codes], words.offsets
        )

    def _count_words(self, words: list[str]) -> pa.Array:
        counts_by_pretoken: dict[str, int] = {}
        counts = []
        for word in words:
            segments = self._special.split(word)
            num_tokens = len(segments) - 1
            for segment in segments:
                for pretoken, _ in self._pre_tokenize(self._normalize(segment)):
                    if pretoken not in counts_by_pretoken:
                        symbols = [*pretoken[:-1], pretoken[-1] + self._word_end]
                        counts_by_pretoken[pretoken] = len(symbols) - count_merges(
                            symbols, self._ranks
                        )
                    num_tokens += counts_by_pretoken[pretoken]
            counts.append(num_tokens)
        return pa.array(counts, pa.int32())


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        settings["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)] + [
        f"{option} on {token['content']}"
        for token in settings["added_tokens"]
        for option in ("normalized", "single_word", "lstrip", "rstrip")
        if token.get(option)
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that counting does not support: {unsupported}"
        )
