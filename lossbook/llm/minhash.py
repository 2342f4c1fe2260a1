"""Batched shingling, MinHash signatures and near-duplicate matching within a bounded-size tile."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossbook.llm.words import (
    combine_hashes,
    hash_words,
    lengths_to_offsets,
    run_groups,
    run_positions,
    run_sums,
    split_words,
)

# Number of shingles hashed at a time, chosen to fit in the CPU cache.
_CACHED_SHINGLES = 32_768
_VERIFICATION_ERROR_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """Matches texts by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    ``percent`` is the similarity threshold. With the default LSH bands, the probability that two
    texts share no bucket is 5e-6 at exactly 75 percent similarity and 5e-8 at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """The minimum matching signature values, for a miss rate of up to 1e-6 at the threshold."""
        n, p = self.hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(k for k, prob in enumerate(cdf) if prob > _VERIFICATION_ERROR_RATE)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array and its offsets."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with too few words still produces a single shingle.
        hashes = hash_words(words.vocabulary)[words.codes]
        padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        windows = padded[: len(padded) - padding]
        for shift in range(1, self.shingle_words):
            windows = combine_hashes(windows, padded[shift : shift + len(windows)])

        counts = np.minimum(lengths, np.maximum(lengths - padding, 1))
        starts = words.offsets[:-1] + padding * np.arange(len(lengths))
        shingles = windows[run_positions(starts, counts)]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each multiply-add-shift hash, or zeros if it is empty."""
        coefficients = np.random.PCG64(self.seed).random_raw((self.hashes, 2))
        nonempty = np.flatnonzero(np.diff(offsets))
        bounds = np.append(offsets[nonempty], offsets[-1])
        minima = np.empty((self.hashes, len(nonempty)), np.uint64)
        for first, end in run_groups(bounds, _CACHED_SHINGLES):
            keys = shingles[bounds[first] : bounds[end]] >> np.uint64(32)
            starts = bounds[first:end] - bounds[first]
            hashed = np.empty_like(keys)
            for row, (multiplier, addend) in zip(minima, coefficients, strict=True):
                np.multiply(keys, multiplier, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=row[first:end])
        signatures = np.zeros((len(offsets) - 1, self.hashes), "<u4")
        signatures[nonempty] = minima.T >> np.uint64(32)
        return signatures

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges that connect the ``label``s of a tile's matching ``text``s.

        Texts on one ``side`` are compared with those on the other, or pairwise if there is only
        one side. Pairs that are already connected are skipped, the rest are filtered by signature,
        and the remaining candidates are verified by exact Jaccard similarity.
        """
        shingles, offsets = self.shingle_sets(tile["text"].combine_chunks())
        signatures = self.signatures(shingles, offsets)
        min_matches = self.least_agreement
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(codes), bool)
        labels = tile["label"].to_numpy().copy()
        side = tile["side"].to_numpy()
        small_side, large_side = sorted(
            (np.flatnonzero(side), np.flatnonzero(~side)), key=len
        )
        edges = [np.empty((0, 2), np.int64)]
        for probe in small_side if len(small_side) else large_side:
            others = large_side if len(small_side) else large_side[probe + 1 :]
            others = others[labels[others] != labels[probe]]
            others = others[
                (signatures[others] == signatures[probe]).sum(axis=1) >= min_matches
            ]
            if not len(others):
                continue
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = True
            other_codes = codes[run_positions(offsets[others], sizes[others])]
            overlap = run_sums(in_probe[other_codes], lengths_to_offsets(sizes[others]))
            in_probe[probe_codes] = False
            is_match = 100 * overlap >= self.percent * (
                sizes[probe] + sizes[others] - overlap
            )
            matched = np.unique(labels[others[is_match]])
            edges.append(
                np.column_stack([matched, np.full(len(matched), labels[probe])])
            )
            labels[np.isin(labels, matched)] = labels[probe]
        return pa.table(list(np.concatenate(edges).T), ["node", "target"])
