"""Platt scaling: a logistic curve that turns a classifier's margin into a probability."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(20)


class Sigmoid(NamedTuple):
    """The logistic function ``1 / (1 + exp(-(slope * margin + intercept)))``."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.intercept)))


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> Sigmoid:
    """Fit a sigmoid to held-out margins by maximum likelihood, using Newton's method.

    Labels are smoothed with one pseudo-count per class, so the coefficients stay finite when the
    classes are perfectly separable. Empty input produces a constant probability of 0.5.
    """
    order = np.lexsort((is_positive, margins))
    margins = margins[order]
    is_positive = is_positive[order]
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    weights = np.array([0.0, np.log((num_positive + 1) / (num_negative + 1))])
    for _ in range(_NEWTON_STEPS):
        probs = Sigmoid(*weights)(margins)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights + step_size * step for step_size in _STEP_SIZES), key=log_loss
        )
    return Sigmoid(*weights.tolist())
