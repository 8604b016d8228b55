"""A linear-chain conditional random field with two labels, good (1) and bad (0).

A label sequence's score is the sum of the unary scores of its good lines, plus a coupling weight
for each adjacent pair with the same label. Messages are log odds. Chains are concatenated and
processed as one vectorised batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfline.llm.batches import sizes_to_offsets, expand_ranges


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _get_timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Group line indices by position within their chain, starting at the second position."""
    positions = expand_ranges(0, lengths)
    return np.split(
        np.argsort(positions, kind="stable"),
        sizes_to_offsets(np.bincount(positions))[1:-1],
    )[1:]


def _forward_backward(
    unary: np.ndarray, coupling: float, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log odds, both including its own unary score."""

    def compute_message(log_odds):
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    forward, backward = unary.copy(), unary.copy()
    for indices in timesteps:
        forward[indices] += compute_message(forward[indices - 1])
    for indices in reversed(timesteps):
        backward[indices - 1] += compute_message(backward[indices])
    return forward, backward


def compute_marginals(
    unary: np.ndarray, coupling: float, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each line is good, given its whole chain."""
    forward, backward = _forward_backward(
        unary, coupling, _get_timestep_indices(lengths)
    )
    return sigmoid(forward + backward - unary)


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a convex function using BFGS with backtracking line search.

    ``loss_fn`` returns the loss and its gradient.
    """
    params = np.zeros(n_params)
    inv_hessian = np.eye(n_params)
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-10:
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        if (curvature := step @ grad_delta) > 0:
            projection = np.eye(n_params) - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
    return params


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximum likelihood with L2 regularisation."""
    timesteps = _get_timestep_indices(lengths)
    last_idx = sizes_to_offsets(lengths)[1:] - 1
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    n_agreements = np.count_nonzero(labels[left_idx] == labels[left_idx + 1])
    observed = np.append(labels @ features, n_agreements)
    n_samples = max(len(labels), 1)

    def compute_loss_and_gradient(params):
        unary = features @ params[:-1]
        coupling = params[-1]
        forward, backward = _forward_backward(unary, coupling, timesteps)
        left = forward[left_idx]
        right = backward[left_idx + 1]
        log_z = (
            np.logaddexp(left, coupling).sum()
            + np.logaddexp(forward[last_idx], 0).sum()
        )
        agree_probs = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        expected = np.append(
            sigmoid(forward + backward - unary) @ features, agree_probs.sum()
        )
        loss = log_z - observed @ params + l2_penalty * params @ params / 2
        return loss / n_samples, (expected - observed + l2_penalty * params) / n_samples

    params = _minimise_bfgs(compute_loss_and_gradient, len(observed))
    return params[:-1], float(params[-1])
