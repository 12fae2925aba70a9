"""Numerical solvers that fit the classifiers on a bounded sample of sparse binary feature rows."""

from collections.abc import Sequence

import numpy as np


def fit_hinge(
    rows: Sequence[np.ndarray],
    y: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_passes: int = 5000,
) -> np.ndarray:
    """Fit the weights of a linear SVM by dual coordinate descent (Hsieh et al., ICML 2008).

    Row i has the value `scales[j]` at each feature j in `rows[i]`, and the label `y[i]` (-1 or 1).
    Minimises half the squared weight norm plus `cost` times the total hinge loss. Stops when the
    relative duality gap is within `tolerance`, and raises if it does not converge in `max_passes`.
    """
    squared_scales = scales**2
    squared_norms = [squared_scales[row].sum() for row in rows]
    # `coefs` holds weights times scales, so a margin is a plain sum over a row's features.
    coefs = np.zeros(len(scales))
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for epoch in range(max_passes):
        if epoch % 10 == 0:
            slack = 1 - y * np.array([coefs[row].sum() for row in rows])
            weights = np.divide(
                coefs, scales, out=np.zeros(len(scales)), where=scales != 0
            )
            primal = weights @ weights / 2 + cost * np.maximum(slack, 0).sum()
            if primal - (duals.sum() - weights @ weights / 2) <= tolerance * primal:
                return weights
            active_set = np.flatnonzero(np.where(slack > 0, duals < cost, duals > 0))
        for i in rng.permutation(active_set).tolist():
            row = rows[i]
            gradient = y[i] * coefs[row].sum() - 1
            step = min(max(duals[i] - gradient / squared_norms[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                coefs[row] += step * y[i] * squared_scales[row]
    raise RuntimeError(f"the SVM did not converge in {max_passes} passes")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_sigmoid(margins: np.ndarray, y: np.ndarray, max_steps: int = 200) -> np.ndarray:
    """Fit the slope and intercept that calibrate margins into probabilities (Platt, 1999)."""
    positives = (y > 0).sum()
    negatives = (y < 0).sum()
    targets = np.where(y > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(max_steps):
        predicted = sigmoid(design @ params)
        gradient = design.T @ (predicted - targets)
        if np.abs(gradient).max() < 1e-6:
            return params
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        params -= np.linalg.solve(hessian, gradient)
    raise RuntimeError(f"the calibration did not converge in {max_steps} steps")
