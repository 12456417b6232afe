"""Exact linear SVM (hinge loss, C, unpenalised bias) by SMO, used only to check trained models."""

from __future__ import annotations

import numpy as np


def smo(x: np.ndarray, y: np.ndarray, c: float = 1.0, eps: float = 1e-9, max_steps: int = 2_000_000):
    """Returns (w, b, alpha) minimising 0.5*|w|^2 + c*sum(max(0, 1 - y*(x.w + b))), y in {-1, +1}."""
    n = len(y)
    alpha = np.zeros(n)
    w = np.zeros(x.shape[1])
    sq = np.einsum("ij,ij->i", x, x)
    grad = -np.ones(n)                       # gradient of 0.5 a'Qa - sum(a)
    for _ in range(max_steps):
        up = ((y > 0) & (alpha < c)) | ((y < 0) & (alpha > 0))
        low = ((y > 0) & (alpha > 0)) | ((y < 0) & (alpha < c))
        score = -y * grad
        i = np.flatnonzero(up)[np.argmax(score[up])]
        j = np.flatnonzero(low)[np.argmin(score[low])]
        if score[i] - score[j] < eps:
            break
        quad = max(sq[i] + sq[j] - 2 * x[i] @ x[j], 1e-12)
        step = (score[i] - score[j]) / quad
        # Move along y_i e_i - y_j e_j within the box.
        step = min(step, c - alpha[i] if y[i] > 0 else alpha[i], alpha[j] if y[j] > 0 else c - alpha[j])
        alpha[i] += y[i] * step
        alpha[j] -= y[j] * step
        dw = step * (x[i] - x[j])
        w += dw
        grad += y * (x @ dw)
    free = (alpha > 1e-9) & (alpha < c - 1e-9)
    if free.any():
        b = float(np.mean(y[free] - x[free] @ w))
    else:
        score = -y * grad
        b = float((score[up].max() + score[low].min()) / 2) if up.any() and low.any() else 0.0
    return w, b, alpha


def objective(x, y, w, b, c=1.0):
    return 0.5 * w @ w + c * np.maximum(0.0, 1.0 - y * (x @ w + b)).sum()


def least_objective(x, y, c=1.0, max_steps=200_000):
    """A lower bound of the objective: the value of the dual problem at the solver's multipliers."""
    w, _, alpha = smo(x, y, c, eps=1e-4, max_steps=max_steps)
    return alpha.sum() - 0.5 * w @ w
