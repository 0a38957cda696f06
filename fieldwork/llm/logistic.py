"""Logistic regression on small samples, as a helper of the classifiers."""

from __future__ import annotations

import numpy as np


def fit_logistic(design: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights that minimise the log loss plus ``ridge / 2`` times their squares.

    Newton steps are halved until the loss falls, so classes that can be told apart perfectly do no harm.
    """

    def loss(w: np.ndarray) -> float:
        odds = design @ w
        return float(np.logaddexp(0, odds).sum() - y @ odds + ridge / 2 * w @ w)

    w = np.zeros(design.shape[1])
    now = loss(w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (p - y) + ridge * w
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), slope)
        size = 1.0
        while (new := loss(w - size * step)) > now and size > 1e-9:
            size /= 2
        if now - new <= 1e-9 * (1 + abs(now)):
            break
        w, now = w - size * step, new
    return w
