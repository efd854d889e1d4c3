"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

A labelling's score is the sum of the *unary scores* of positions labelled good, plus a *coupling*
for each adjacent pair with equal labels. A unary score is linear in the features of the current,
previous and next positions (Lafferty, McCallum and Pereira, "Conditional random fields", 2001).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from aislewise.llm.common.ragged import Ragged

# Features are clipped to this many standard deviations from their mean.
MAX_Z_SCORE = 8.0
REGULARISATION = 2.0
MAX_ITERATIONS = 150
TOLERANCE = 1e-5
REMEMBERED_STEPS = 20


@dataclass(frozen=True)
class LinearChainCrf:
    """``weights`` has a row per feature and columns for the current, previous and next position."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    coupling: float = 0.0

    @classmethod
    def fit(cls, sequences: Ragged, is_good: np.ndarray) -> LinearChainCrf:
        """Fit to sequences of feature rows by L2-regularised maximum conditional likelihood."""
        n_features = sequences.values.shape[1]
        if not len(is_good):
            return cls(
                np.zeros(n_features), np.ones(n_features), np.zeros((n_features, 3))
            )
        centres = sequences.values.mean(axis=0)
        scales = np.maximum(sequences.values.std(axis=0), 0.02)
        standardised = Ragged(
            _standardise(sequences.values, centres, scales), sequences.offsets
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = negative_log_likelihood(parameters, standardised, is_good)
            l2_gradient = REGULARISATION * parameters
            return loss + l2_gradient @ parameters / 2, gradient + l2_gradient

        optimum = _minimise(objective, np.zeros(3 * n_features + 2))
        return cls(centres, scales, optimum[:-2].reshape(-1, 3), *optimum[-2:].tolist())

    def marginals(self, sequences: Ragged) -> np.ndarray:
        """Return the marginal probability that each position is good, given its whole sequence."""
        scores = (
            _standardise(sequences.values, self.centres, self.scales) @ self.weights
        )
        unary_scores = (
            np.take_along_axis(scores, _neighbour_indices(sequences), axis=0).sum(
                axis=1
            )
            + self.bias
        )
        forward, backward = _forward_backward(
            Ragged(unary_scores, sequences.offsets), self.coupling
        )
        return _sigmoid(forward + backward - unary_scores)


def negative_log_likelihood(
    parameters: np.ndarray, sequences: Ragged, is_good: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``parameters`` (flattened weights, bias and coupling)."""
    weights, (bias, coupling) = parameters[:-2].reshape(-1, 3), parameters[-2:]
    neighbours = _neighbour_indices(sequences)
    unary_scores = (
        np.take_along_axis(sequences.values @ weights, neighbours, axis=0).sum(axis=1)
        + bias
    )
    forward, backward = _forward_backward(
        Ragged(unary_scores, sequences.offsets), coupling
    )

    pair_ends = np.flatnonzero(sequences.places() > 0)
    left_logits = forward[pair_ends - 1]
    right_logits = backward[pair_ends]
    # Each position multiplies the partition function by the normaliser of its forward message.
    transition_terms = np.logaddexp(coupling, left_logits) - np.logaddexp(
        0, left_logits
    )
    log_partition = np.logaddexp(0, forward).sum() + transition_terms.sum()
    n_agreements = np.count_nonzero(is_good[pair_ends] == is_good[pair_ends - 1])
    agreement_logits = (
        coupling
        + np.logaddexp(0, left_logits + right_logits)
        - np.logaddexp(left_logits, right_logits)
    )

    residuals = _sigmoid(forward + backward - unary_scores) - is_good
    score_gradients = np.column_stack(
        [np.bincount(rows, residuals, len(residuals)) for rows in neighbours.T]
    )
    scalar_gradients = [
        residuals.sum(),
        _sigmoid(agreement_logits).sum() - n_agreements,
    ]
    loss = log_partition - unary_scores[is_good].sum() - coupling * n_agreements
    return loss, np.append(sequences.values.T @ score_gradients, scalar_gradients)


def _standardise(
    features: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.clip((features - centres) / scales, -MAX_Z_SCORE, MAX_Z_SCORE)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _neighbour_indices(sequences: Ragged) -> np.ndarray:
    """Return each position's current, previous and next row index, clamped to its sequence."""
    positions = sequences.places()
    rows = np.arange(len(positions))
    has_next = np.roll(positions, -1) > 0
    return np.column_stack([rows, rows - (positions > 0), rows + has_next])


def _forward_backward(
    unary_scores: Ragged, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds that each position is good, given the sequence up to it and from it."""
    reversed_scores = Ragged.from_sizes(
        unary_scores.values[::-1], unary_scores.sizes[::-1]
    )
    return _forward(unary_scores, coupling), _forward(reversed_scores, coupling)[::-1]


def _forward(unary_scores: Ragged, coupling: float) -> np.ndarray:
    """Run the forward pass as a prefix scan of 2x2 transfer matrices, in log(max length) steps."""
    p_good = _sigmoid(unary_scores.values)
    positions = unary_scores.places()
    p_same = _sigmoid(np.clip(coupling, -30, 30))
    # products[i, j] is the weight of label i at the first position covered and j after the last.
    products = np.array([[p_same, 1 - p_same], [1 - p_same, p_same]])[:, :, None] * [
        [1 - p_good],
        [p_good],
    ]
    rows, stride = np.flatnonzero(positions), 1
    while len(rows):
        combined = np.einsum(
            "ikn,kjn->ijn", products.take(rows - stride, 2), products.take(rows, 2)
        )
        products[:, :, rows] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        rows = rows[positions[rows] >= stride]
    to_bad, to_good = products.sum(axis=0)
    return unary_scores.values + np.where(
        positions > 0, np.roll(np.log(to_good / to_bad), 1), 0
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=REMEMBERED_STEPS)
    for _ in range(MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= TOLERANCE * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction
