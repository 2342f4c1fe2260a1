"""Training and scoring for a hashed maximum-entropy language model with a hierarchical softmax.

Every training word is a leaf in a class tree: frequent words are near the root, and the tree gets
deeper as the vocabulary grows. Out-of-vocabulary words have one leaf per suffix bucket.

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | ...).

Each factor is a softmax whose logits are the log priors from the corpus frequencies plus the
weights of the history's hashed features. All features are word-level.

Leaves are ordered by frequency *rank*, most frequent first. The tree is therefore determined by
the histogram of word counts, and the model does not need to store a vocabulary.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from lossbook.llm.words import combine_hashes, lengths_to_offsets

# Number of suffix buckets. The low bits of a word key are derived from the word's last two bytes.
ENDINGS = 256
SMOOTHING = 0.1

_BATCH_TOKENS = 4096
_BATCH_CLASSES = 4096
_CACHE_LINE_BYTES = 128


@dataclass(frozen=True)
class ModelShape:
    """Model hyperparameters. The size of the weight table is independent of the corpus.

    A class has up to ``width`` children, and the weight table has ``2 ** table_bits`` rows. Each
    template lists the lags of the words in one feature: by default a bigram, a trigram and two
    skip bigrams. Higher ``damping`` lowers the learning rate of rare features, and so does a
    smaller table, which has more hash collisions.
    """

    width: int = 32
    table_bits: int = 19
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    damping: float = 8.0

    def __post_init__(self) -> None:
        if self.width < 2 or self.width % 2:
            raise ValueError("The width must be even and positive")

    @property
    def history(self) -> int:
        """The context length of the features, in words."""
        return max(map(max, self.templates))


class _ClassTree(NamedTuple):
    """A class tree. Each of ``levels`` holds its class hash terms and their children's log priors.

    ``paths[i, d]`` indexes the flattened priors of level ``d`` at the node on the path to word
    ``i``. It is -1 if the path ends above that level.
    """

    paths: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class MaxEnt:
    """A model's class tree and weights. ``visits`` counts the updates to each weight row.

    Words ranked from ``first_ranks[i]`` up to the next entry occur ``counts[i]`` times. The first
    ``leaves[d]`` slots of level ``d`` are words, and the rest are classes.
    """

    shape: ModelShape
    counts: np.ndarray
    first_ranks: np.ndarray
    leaves: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, shape: ModelShape, counts: np.ndarray, n_words: np.ndarray
    ) -> "MaxEnt":
        """Build the unigram model in which ``n_words[i]`` words occur ``counts[i]`` times each."""
        order = np.argsort(-counts)
        first_ranks = lengths_to_offsets(np.append(n_words[order], ENDINGS))
        weights = np.zeros((2**shape.table_bits, shape.width), np.float32)
        visits = np.zeros(len(weights))
        model = cls(
            shape,
            np.append(counts[order], 0),
            first_ranks,
            np.empty(0),
            weights,
            visits,
        )
        leaf_counts, n_slots = [], shape.width
        while sum(leaf_counts) < first_ranks[-1]:
            leaf_counts.append(model._leaves_among(n_slots, sum(leaf_counts)))
            n_slots = (n_slots - leaf_counts[-1]) * shape.width
        return replace(model, leaves=np.array(leaf_counts))

    def working_copy(self) -> "MaxEnt":
        """Return a copy with native NumPy dtypes and cache-line-aligned rows for fast access."""
        weights = _allocate_aligned(*self.weights.shape)
        weights[:] = self.weights
        return replace(
            self, weights=weights, visits=self.visits.view(np.float64).copy()
        )

    def unseen_ranks(self, word_keys: np.ndarray) -> np.ndarray:
        """Return the out-of-vocabulary rank for each word key."""
        return self.first_ranks[-2] + word_keys % ENDINGS

    def counts_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the training count of the word at each rank."""
        return self.counts[np.searchsorted(self.first_ranks[:-1], ranks, "right") - 1]

    def log_probabilities(
        self,
        word_keys: np.ndarray,
        ranks: np.ndarray,
        codes: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the natural log of P(word | history) at the given positions of a token stream.

        ``codes`` is the dictionary-encoded stream: each code indexes ``word_keys`` and ``ranks``.
        """
        tree = self._tree(ranks)
        log_probs = np.zeros(len(positions))
        # The weight rows are not needed after they are summed, so all templates share one buffer.
        buffers = [_allocate_aligned(_BATCH_TOKENS, self.shape.width)] * len(
            self.shape.templates
        )
        for start in range(0, len(positions), _BATCH_TOKENS):
            batch = positions[start : start + _BATCH_TOKENS]
            for tokens, _, odds, targets in self._softmaxes(
                word_keys, tree, codes, batch, buffers
            ):
                normalizer = np.einsum("ij->i", odds)
                log_probs[start + tokens] += np.log(odds.take(targets)) - np.log(
                    normalizer
                )
        return log_probs

    def learn(
        self,
        word_keys: np.ndarray,
        ranks: np.ndarray,
        codes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Run one epoch of mini-batch SGD over the given positions, shuffled with a fixed seed."""
        tree = self._tree(ranks)
        shuffled = np.random.default_rng(0).permutation(positions)
        buffers = _allocate_aligned(
            len(self.shape.templates), _BATCH_TOKENS, self.shape.width
        )
        for start in range(0, len(shuffled), _BATCH_TOKENS):
            batch = shuffled[start : start + _BATCH_TOKENS]
            for _, rows, error, targets in self._softmaxes(
                word_keys, tree, codes, batch, buffers
            ):
                error /= -np.einsum("ij->i", error)[:, None]
                error.ravel()[targets] += 1
                self._step(rows, buffers[:, : len(error)], error)

    def _step(
        self, rows: np.ndarray, row_weights: np.ndarray, error: np.ndarray
    ) -> None:
        """Apply a gradient step to each template's ``rows``, given their current ``row_weights``.

        Rows updated once in the batch are overwritten whole; the others use a scatter-add.
        """
        width = self.shape.width
        n_pairs = self.shape.width // 2
        steps, is_shared = self._visit(rows)
        row_view = self.weights.view(f"V{self.weights.itemsize * width}")
        for template_rows, step, weights in zip(
            rows, steps * ~is_shared, row_weights, strict=True
        ):
            updated = step.repeat(width).reshape(-1, width)
            updated *= error
            updated += weights
            row_view.put(template_rows, updated.view(row_view.dtype))

        # Every template has the same tokens, so a flat index into rows wraps around to its token.
        shared_idx = np.flatnonzero(is_shared)
        delta = error.take(shared_idx, axis=0, mode="wrap").ravel()
        delta *= steps.take(shared_idx).repeat(width)
        # Adding two weights at a time, as one complex number, halves the scattered writes.
        pairs = np.repeat(
            (rows.take(shared_idx) - np.arange(len(shared_idx))) * n_pairs, n_pairs
        )
        pairs += np.arange(len(pairs))
        np.add.at(
            self.weights.view(np.complex64).ravel(), pairs, delta.view(np.complex64)
        )

    def _visit(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Increment the rows' update counts; return step sizes and a mask of repeated rows.

        Step sizes decay with the count, and no template changes a weight by more than 2 per step.
        """
        initial_counts = self.visits.take(rows)
        before, after = np.empty((2, *rows.shape))
        for i, template_rows in enumerate(rows):
            before[i] = self.visits.take(template_rows)
            np.add.at(self.visits, template_rows, 1.0)
            after[i] = self.visits.take(template_rows)
        is_shared = self.visits.take(rows) - initial_counts > 1.5
        steps = 1 / (
            self.shape.damping + 2 * before / self.shape.width + (after - before) / 2
        )
        return steps.astype(np.float32), is_shared

    def _softmaxes(
        self,
        word_keys: np.ndarray,
        tree: _ClassTree,
        codes: np.ndarray,
        positions: np.ndarray,
        buffers: Iterable[np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level's token indices, active rows, exp(logits) and flat target indices.

        The active rows' weights are left at the start of each template's entry in ``buffers``.
        """
        history = {
            lag: word_keys.take(codes.take(positions - lag)).astype(np.uint64)
            for lag in range(1, self.shape.history + 1)
        }
        # A pair's hash is the sum of one term per part, so all levels can reuse the feature terms.
        features = np.empty((len(self.shape.templates), len(positions)), np.uint64)
        for i, template in enumerate(self.shape.templates):
            feature = np.full(len(positions), i + 1, np.uint64)
            for lag in template:
                feature = combine_hashes(feature, history[lag])
            features[i] = combine_hashes(feature, np.uint64(0))

        unused_bits = np.uint64(64 - self.shape.table_bits)
        width = self.shape.width
        paths = tree.paths.take(codes.take(positions), axis=0)
        for depth, (class_terms, log_priors) in enumerate(tree.levels):
            tokens = np.flatnonzero(paths[:, depth] >= 0)
            slots = paths[:, depth].take(tokens).astype(np.intp)
            class_idx = slots // width
            hashes = features.take(tokens, axis=1)
            hashes += class_terms.take(class_idx)
            hashes >>= unused_bits
            rows = hashes.view(np.int64)
            logits = log_priors.take(class_idx, axis=0)
            for active, buffer in zip(rows, buffers, strict=True):
                # All indices are in range; "clip" avoids the extra copy made by the default mode.
                logits += self.weights.take(
                    active, axis=0, out=buffer[: len(active)], mode="clip"
                )
            odds = np.exp(logits.clip(-80, 80, out=logits), out=logits)
            yield tokens, rows, odds, (
                np.arange(len(tokens)) - class_idx
            ) * width + slots

    def _tree(self, ranks: np.ndarray) -> _ClassTree:
        """Build the subtree that covers the given ranks, with levels ordered from the root down.

        In rank order, the words that reach a level come last, and those of a class are contiguous.
        """
        level_starts = lengths_to_offsets(self.leaves)
        width = self.shape.width
        order = np.argsort(ranks)
        ranks = ranks[order]
        offsets = np.searchsorted(ranks, level_starts)
        paths = np.full((len(ranks), len(self.leaves)), -1, np.int32)
        levels = []
        parents = np.empty(0, np.int64)
        for depth in reversed(range(len(self.leaves))):
            leaf_slots = (
                ranks[offsets[depth] : offsets[depth + 1]] - level_starts[depth]
            )
            slots = np.append(leaf_slots, parents + self.leaves[depth])
            parents = slots // width
            is_first = np.diff(parents, prepend=-1) > 0
            classes = parents[is_first]
            class_idx = np.cumsum(is_first) - 1
            paths[offsets[depth] :, depth] = slots + (class_idx - parents) * width
            class_keys = combine_hashes(classes.astype(np.uint64), np.uint64(depth))
            class_terms = combine_hashes(np.zeros_like(class_keys), class_keys)
            levels.append((class_terms, self._log_priors(depth, classes)))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return _ClassTree(paths.take(inverse_order, axis=0), levels[::-1])

    def _log_priors(self, depth: int, classes: np.ndarray) -> np.ndarray:
        """Return the prior log P(child | class) for classes whose children are at this depth."""
        width = self.shape.width
        starts = lengths_to_offsets(self.leaves)
        # Most classes consist of rare words with the same count, so their priors are uniform.
        priors = np.full((len(classes), width), -np.log(width), np.float32)
        class_starts = starts[depth] + classes * width
        is_uniform = self.counts_of(class_starts) == self.counts_of(
            class_starts + width - 1
        )
        nonuniform = np.flatnonzero(
            ~is_uniform | (class_starts + width > starts[depth + 1])
        )
        for start in range(0, len(nonuniform), _BATCH_CLASSES):
            batch = nonuniform[start : start + _BATCH_CLASSES]
            bounds = classes[batch, None] * width + np.arange(width + 1)
            mass = 1e-30
            for first_rank, n_leaves in zip(
                starts[depth:-1], self.leaves[depth:], strict=True
            ):
                mass = mass + np.diff(
                    self._mass_before(first_rank + np.minimum(bounds, n_leaves))
                )
                bounds = np.maximum(bounds - n_leaves, 0) * width
            priors[batch] = np.log(mass / mass.sum(axis=1, keepdims=True))
        return priors

    def _leaves_among(self, n_slots: int, first_rank: int) -> int:
        """Return how many of a level's slots are leaves, assigning words from ``first_rank`` on.

        A word gets a slot if its mass is closer to a remaining class's than to its children's.
        """
        end = int(self.first_ranks[-1])
        if end - first_rank <= n_slots:
            return end - first_rank

        def is_below_cutoff(slot: int) -> bool:
            mass, tail_mass = np.diff(
                self._mass_before(np.array([0, 1, end]) + first_rank + slot)
            )
            return mass * self.shape.width**0.5 < tail_mass / (n_slots - slot - 1)

        return bisect_left(range(n_slots - 1), True, key=is_below_cutoff)

    def _mass_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the cumulative smoothed count of the words before each rank."""
        cumulative_mass = np.cumsum(
            (self.counts + SMOOTHING) * np.diff(self.first_ranks)
        )
        return np.interp(ranks, self.first_ranks, np.append(0, cumulative_mass))


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized float32 array aligned to a cache line."""
    buffer = np.empty(4 * math.prod(shape) + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
