"""Sparse logistic regression on word and stem features, plus a few dense features."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lossbook.llm.words import lengths_to_offsets, run_positions

# A word's key is the hash of its stem, followed by this many bits of the hash of the whole word.
WORD_BITS = 30

_L1, _L2 = 0.5, 0.01
_PRIOR_STRENGTH = 1.0

# L-BFGS has converged once the relative loss reduction over this many steps is within the tolerance.
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-3

_BATCH_PAIRS = 2**16


@dataclass(frozen=True)
class _Columns:
    """A column-oriented sparse feature matrix.

    The document indices of feature ``i`` are the ``sizes[i]`` entries starting at
    ``rows[starts[i]]``, and may contain duplicates.
    """

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, feature_indices: np.ndarray) -> "_Columns":
        """Select the given features into a new contiguous matrix."""
        sizes = self.sizes[feature_indices]
        rows = self.rows[run_positions(self.starts[feature_indices], sizes)]
        return _Columns(rows.astype(np.intp), lengths_to_offsets(sizes)[:-1], sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-document ``values`` over the occurrences of each feature."""
        prefix_sums = np.zeros(len(self.rows) + 1)
        for start in range(0, len(self.rows), _BATCH_PAIRS):
            batch = slice(start, start + _BATCH_PAIRS)
            values.take(self.rows[batch], out=prefix_sums[1:][batch], mode="clip")
        np.cumsum(prefix_sums, out=prefix_sums)
        return prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]


class _Features:
    """An inverted index from features to documents: words first, then stems, each sorted by key."""

    def __init__(self, word_sets: "WordSets") -> None:
        self.words, word_indices = np.unique(word_sets.vocabulary, return_inverse=True)
        self.stems, stem_starts = np.unique(self.words >> WORD_BITS, return_index=True)
        pairs = word_indices[word_sets.codes]
        offsets = lengths_to_offsets(np.bincount(pairs, minlength=len(self.words)))
        # Pack the word index into the high 32 bits and the document into the low 32 to sort in place.
        pairs <<= 32
        pairs |= word_sets.rows
        pairs.sort()
        starts = np.concatenate([offsets[:-1], offsets[stem_starts]])
        sizes = np.concatenate(
            [np.diff(offsets), np.diff(offsets[stem_starts], append=len(pairs))]
        )
        self.columns = _Columns(pairs.astype(np.int32), starts, sizes)


@dataclass(frozen=True)
class WordSets:
    """Distinct (document, word) pairs: document ``rows[i]`` contains ``vocabulary[codes[i]]``."""

    vocabulary: np.ndarray
    rows: np.ndarray
    codes: np.ndarray

    @cached_property
    def features(self) -> _Features:
        """The inverted index, cached for reuse across fits on these documents."""
        return _Features(self)


@dataclass(frozen=True)
class LinearModel:
    """Word and stem weights, sorted by ascending key, plus the dense feature weights."""

    words: np.ndarray
    word_weights: np.ndarray
    stems: np.ndarray
    stem_weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(self, word_sets: WordSets, dense: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each document."""
        weights = _lookup_weights(word_sets.vocabulary, self.words, self.word_weights)
        weights += _lookup_weights(
            word_sets.vocabulary >> WORD_BITS, self.stems, self.stem_weights
        )
        nonzero = np.flatnonzero((weights != 0)[word_sets.codes])
        sparse_margins = np.bincount(
            word_sets.rows[nonzero], weights[word_sets.codes[nonzero]], len(dense)
        )
        return _sigmoid(sparse_margins + dense @ self.dense_weights)


def fit(word_sets: WordSets, dense: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a model on all words and stems in two stages, ignoring documents labelled NaN.

    L1 regularization first zeroes most weights, so that long documents do not accumulate noise. It
    also underweights correlated words, so the selected features are refitted with an L2 penalty
    towards their univariate log-odds ratios. Stem features let words that are too rare to learn
    individually share evidence with related words. The first dense feature must be the constant 1.
    """
    # Uncentred features would absorb part of the intercept and bias documents of unusual length.
    means = np.append(0.0, dense[:, 1:].sum(axis=0) / max(len(dense), 1))
    features = word_sets.features
    dense = dense - means
    selected = _select_features(features.columns, dense, labels)
    columns = features.columns.take(selected)
    posting_lists = np.split(columns.rows, columns.starts)[1:]
    log_odds_ratios = np.array(
        [_log_odds(labels[np.unique(rows)]) for rows in posting_lists]
    ) - _log_odds(labels)
    initial_weights = np.zeros(len(selected) + dense.shape[1])
    solution, _ = _fit_weights(
        columns, dense, labels, initial_weights, log_odds_ratios, 0.0, _PRIOR_STRENGTH
    )
    weights, dense_weights = np.split(solution, [len(selected)])
    dense_weights[0] -= means @ dense_weights
    is_word = selected < len(features.words)
    words = features.words[selected[is_word]]
    stems = features.stems[selected[~is_word] - len(features.words)]
    return LinearModel(words, weights[is_word], stems, weights[~is_word], dense_weights)


def _select_features(
    columns: _Columns, dense: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the indices of features with nonzero weight in an L1-regularized fit.

    Each pass computes the gradient of every feature. Features whose absolute gradient exceeds the
    L1 penalty enter the active set in growing batches, highest estimated gain first. Stops when no
    candidates remain, or when all have been added and the loss has converged.
    """
    active = np.empty(0, np.intp)
    weights = np.empty(0)
    dense_weights = np.zeros(dense.shape[1])
    batch_size = 64
    all_added = False
    prev_loss = np.inf
    while True:
        active_columns = columns.take(active)
        initial_weights = np.append(weights, dense_weights)
        solution, loss = _fit_weights(
            active_columns,
            dense,
            labels,
            initial_weights,
            np.zeros(len(active)),
            _L1,
            _L2,
        )
        residuals = np.nan_to_num(
            labels - _sigmoid(_margins(active_columns, dense, solution))
        )
        weights, dense_weights = np.split(solution, [len(active)])
        active = active[weights != 0]
        weights = weights[weights != 0]
        excess_gradient = np.abs(columns.sums(residuals)) - _L1
        excess_gradient[active] = 0
        candidates = np.flatnonzero(excess_gradient > 0)
        if not len(candidates) or (all_added and prev_loss - loss <= _TOLERANCE * loss):
            return np.sort(active)
        gains = excess_gradient[candidates] ** 2 / columns.sizes[candidates]
        new_features = candidates[np.argsort(-gains, kind="stable")[:batch_size]]
        active = np.append(active, new_features)
        weights = np.append(weights, np.zeros(len(new_features)))
        batch_size = 3 * batch_size
        all_added = len(new_features) == len(candidates)
        prev_loss = loss


def _fit_weights(
    columns: _Columns,
    dense: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    prior: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Minimize the regularized log loss and return the weights (sparse, then dense) and the loss."""
    is_labelled = ~np.isnan(labels)
    signs = 1 - 2 * labels[is_labelled]
    l1_penalties, l2_penalties = np.repeat(
        [[l1, 0.0], [l2, _L2]], [len(prior), dense.shape[1]], axis=1
    )
    prior_mean = np.append(prior, np.zeros(dense.shape[1]))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(columns, dense, weights)
        l2_gradient = l2_penalties * (weights - prior_mean)
        errors = np.where(is_labelled, _sigmoid(margins) - labels, 0.0)
        penalty = (
            l1_penalties @ np.abs(weights) + l2_gradient @ (weights - prior_mean) / 2
        )
        gradient = np.append(columns.sums(errors), errors @ dense) + l2_gradient
        return np.logaddexp(0, signs * margins[is_labelled]).sum() + penalty, gradient

    predicted = _sigmoid(_margins(columns, dense, initial_weights))
    variance = is_labelled * predicted * (1 - predicted)
    hessian_diag = np.append(columns.sums(variance), variance @ dense**2) + l2_penalties
    return _minimize(
        compute_loss_and_gradient, initial_weights, l1_penalties, 1 / hessian_diag
    )


def _minimize(
    objective_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    l1_penalties: np.ndarray,
    inv_hessian_diag: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run orthant-wise L-BFGS (OWL-QN). The loss includes the L1 penalty; the gradient does not."""
    loss, gradient = objective_fn(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while losses[0] - loss > _TOLERANCE * loss:
        pseudo_gradient = gradient + np.where(
            weights,
            l1_penalties * np.sign(weights),
            -np.clip(gradient, -l1_penalties, l1_penalties),
        )
        direction = -_newton_step(pseudo_gradient, history, inv_hessian_diag)
        orthant = np.sign(np.where(weights, weights, -pseudo_gradient))
        for step_size in 0.5 ** np.arange(40):
            trial_weights = weights + step_size * direction
            trial_weights[(l1_penalties > 0) & (trial_weights * orthant <= 0)] = 0
            trial_loss, trial_gradient = objective_fn(trial_weights)
            if trial_loss < loss + min(
                0.0, 1e-4 * pseudo_gradient @ (trial_weights - weights)
            ):
                break
        else:
            if not history:
                break
            history.clear()
            continue
        weight_delta = trial_weights - weights
        gradient_delta = trial_gradient - gradient
        if weight_delta @ gradient_delta > 0:
            history.append(
                (weight_delta, gradient_delta, weight_delta @ gradient_delta)
            )
        losses.append(loss)
        weights = trial_weights
        loss = trial_loss
        gradient = trial_gradient
    return weights, loss


def _newton_step(
    gradient: np.ndarray, history: deque, inv_hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    step, alphas = gradient.copy(), []
    for weight_delta, gradient_delta, curvature in reversed(history):
        alphas.append(weight_delta @ step / curvature)
        step -= alphas[-1] * gradient_delta
    step *= inv_hessian_diag
    if history:
        _, gradient_delta, curvature = history[-1]
        step *= curvature / (gradient_delta**2 @ inv_hessian_diag)
    for weight_delta, gradient_delta, curvature in history:
        step += (alphas.pop() - gradient_delta @ step / curvature) * weight_delta
    return step


def _margins(columns: _Columns, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sparse_weights, dense_weights = np.split(weights, [len(columns.sizes)])
    sparse_margins = np.bincount(
        columns.rows, np.repeat(sparse_weights, columns.sizes), len(dense)
    )
    return sparse_margins + dense @ dense_weights


def _lookup_weights(
    keys: np.ndarray, model_keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    key_weights = np.zeros(len(keys))
    is_in_model = np.isin(keys, model_keys)
    key_weights[is_in_model] = weights[np.searchsorted(model_keys, keys[is_in_model])]
    return key_weights


def _log_odds(labels: np.ndarray) -> float:
    return np.log(((labels == 1).sum() + 0.5) / ((labels == 0).sum() + 0.5))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
