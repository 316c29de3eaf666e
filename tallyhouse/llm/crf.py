"""A binary linear-chain conditional random field (CRF), vectorized over many sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import lengths_to_segment_ids

# An item's emission score uses the features of the previous, current and next items.
NEIGHBOUR_OFFSETS = (-1, 0, 1)
MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF. `weights[feature, neighbour]` and `bias` score label 1; `transitions[a, b]` scores b following a."""

    centre: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item in the sequences that start at `offsets`."""
        emissions = (
            _compute_emission_scores(
                (features - self.centre) @ self.weights,
                _find_items_with_neighbours(offsets),
            )
            + self.bias
        )
        forward, backward, _ = forward_backward(emissions, offsets, self.transitions)
        return _sigmoid(forward + backward)


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each item's forward (including itself) and backward log-odds, and the log partition function."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    first_indices = offsets[:-1][order]
    last_indices = offsets[1:][order] - 1
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    log_partition = 0.0
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0))), 1
    ):
        indices = first_indices[:n_active] + step
        log_normalizer = np.logaddexp(trans_00, forward[indices - 1] + trans_10)
        forward[indices] += (
            np.logaddexp(trans_01, forward[indices - 1] + trans_11) - log_normalizer
        )
        log_partition += log_normalizer.sum()
        indices = last_indices[:n_active] - step
        next_scores = emissions[indices + 1] + backward[indices + 1]
        backward[indices] = np.logaddexp(
            trans_10, next_scores + trans_11
        ) - np.logaddexp(trans_00, next_scores + trans_01)
    return (
        forward,
        backward,
        log_partition + np.logaddexp(0, forward[last_indices]).sum(),
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    chain_offsets: np.ndarray,
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularization.

    `offsets` delimits the sequences for neighbour features, and `chain_offsets` those for label transitions.
    """
    n_features = features.shape[1]
    if not len(labels):
        return LinearChainCRF(
            np.zeros(n_features),
            np.zeros((n_features, len(NEIGHBOUR_OFFSETS))),
            0.0,
            np.zeros((2, 2)),
        )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.01
    scaled = (features - mean) / scale
    neighbours = _find_items_with_neighbours(offsets)
    successors = np.setdiff1d(np.arange(len(labels)), chain_offsets)
    transition_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        return params[5:].reshape(n_features, -1), params[4], params[:4].reshape(2, 2)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, transitions = unpack_params(params)
        emissions = _compute_emission_scores(scaled @ weights, neighbours) + bias
        forward, backward, log_partition = forward_backward(
            emissions, chain_offsets, transitions
        )
        prev_scores = forward[successors - 1]
        next_scores = emissions[successors] + backward[successors]
        pair_scores = (
            np.stack(
                [
                    np.zeros_like(next_scores),
                    next_scores,
                    prev_scores,
                    prev_scores + next_scores,
                ]
            )
            + params[:4, None]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        residuals = _sigmoid(forward + backward) - labels
        score_gradients = np.zeros((len(labels), len(NEIGHBOUR_OFFSETS)))
        for column, (shift, indices) in enumerate(zip(NEIGHBOUR_OFFSETS, neighbours)):
            score_gradients[indices + shift, column] = residuals[indices]
        gradient = [
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - transition_counts,
            [residuals.sum()],
            (scaled.T @ score_gradients).ravel(),
        ]
        loss = log_partition - emissions @ labels - params[:4] @ transition_counts
        return (
            loss + l2_penalty * (params @ params) / 2,
            np.concatenate(gradient) + l2_penalty * params,
        )

    weights, bias, transitions = unpack_params(
        _minimize_lbfgs(
            loss_and_gradient, np.zeros(5 + n_features * len(NEIGHBOUR_OFFSETS))
        )
    )
    return LinearChainCRF(mean, weights / scale[:, None], float(bias), transitions)


def _find_items_with_neighbours(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each neighbour offset, the indices of the items that have that neighbour in their sequence."""
    lengths = np.diff(offsets)
    sequence_ids = lengths_to_segment_ids(lengths)
    positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    return [
        np.flatnonzero(
            (positions + shift >= 0) & (positions + shift < lengths[sequence_ids])
        )
        for shift in NEIGHBOUR_OFFSETS
    ]


def _compute_emission_scores(
    scores: np.ndarray, neighbours: list[np.ndarray]
) -> np.ndarray:
    emissions = np.zeros(len(scores))
    for column, (shift, indices) in enumerate(zip(NEIGHBOUR_OFFSETS, neighbours)):
        emissions[indices] += scores[indices + shift, column]
    return emissions


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            step = step / max(1.0, np.linalg.norm(gradient))
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
