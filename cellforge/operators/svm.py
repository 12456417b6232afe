"""A linear soft-margin SVM with a certified optimum, fitted in few passes over distributed rows.

The hinge loss is smoothed: between 0 and ``width`` it is a parabola. Newton steps minimise the smoothed objective,
each with one pass for gradient and curvature and one for the step length, and the width then shrinks. The slopes of
the smoothed losses are a feasible point of the dual problem, whose value no solution can undercut. Fitting ends when
the objective is within ``tolerance`` of that value, and raises an error when it can't get there.

Executors hold the rows. Curvature is added up as a matrix for the numbers and the ``HEAD`` most frequent indicators
only; for the rest just its diagonal is. Where there are more indicators than that, conjugate gradients find the step:
each takes one pass that multiplies the rows by a direction, and what was added up speeds them up. Memory so grows with
the number of features, never with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

STEPS = 2.0 ** np.arange(3, -21, -1)
ROWS_PER_BLOCK = 50_000
HEAD = 1024
CONJUGATE_STEPS = 100


def _blocks(rows: Iterator, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``(hot, numbers, sign)`` as arrays: indicator positions (-1 for none), numbers, and labels of -1 or 1."""
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield tuple(map(np.array, zip(*block)))
            block = []
    if block:
        yield tuple(map(np.array, zip(*block)))


def _margins(block: tuple, weights: np.ndarray, levels: int) -> np.ndarray:
    hot, numbers, _ = block
    by_level = np.append(weights[:levels], 0.0)  # position -1 finds the zero
    return by_level[hot].sum(axis=1) + numbers @ weights[levels:-1] + weights[-1]


def _slopes(short: np.ndarray, width: float, c: float) -> np.ndarray:
    return c * np.clip(short / width, 0.0, 1.0)


def _smooth(short: np.ndarray, width: float, c: float) -> np.ndarray:
    return c * np.where(short > width, short - width / 2, np.maximum(short, 0.0) ** 2 / (2 * width))


def _features(block: tuple, values: np.ndarray, levels: int) -> np.ndarray:
    """Sum of the block's feature vectors, each times its row's value."""
    hot, numbers, _ = block
    by_level = np.bincount(np.where(hot < 0, levels, hot).ravel(), np.repeat(values, hot.shape[1]), levels + 1)
    return np.concatenate([by_level[:levels], values @ numbers, [values.sum()]])


def _shape(block: tuple, weights: np.ndarray, levels: int, head: np.ndarray, width: float, c: float) -> tuple:
    """Gradient of the block's losses, their hinge loss and slope sums, and their curvature: its diagonal and the
    matrix of the ``head`` indicators, the numbers and the intercept."""
    hot, numbers, sign = block
    short = 1.0 - sign * _margins(block, weights, levels)
    slope = _slopes(short, width, c)
    bent = (short > 0) & (short < width)
    dense = np.hstack([numbers, np.ones((len(sign), 1))])[bent]
    diagonal = _features((hot, numbers ** 2, sign), bent.astype(float), levels)
    place = np.full(levels + 1, -1)
    place[head] = np.arange(len(head))
    near = np.zeros((len(head) + dense.shape[1],) * 2)
    columns = place[hot[bent]].T
    for column in columns:
        seen = column >= 0
        for other in columns:
            both = seen & (other >= 0)
            np.add.at(near, (column[both], other[both]), 1.0)
        np.add.at(near[:, len(head):], column[seen], dense[seen])
    near[len(head):, :len(head)] = near[:len(head), len(head):].T
    near[len(head):, len(head):] = dense.T @ dense
    sums = np.array([c * np.maximum(short, 0.0).sum(), slope.sum()])
    return _features(block, -slope * sign, levels), sums, diagonal * c / width, near * c / width


def _bend(block: tuple, weights: np.ndarray, step: np.ndarray, levels: int, width: float, c: float) -> np.ndarray:
    """The block's curvature times ``step``."""
    short = 1.0 - block[2] * _margins(block, weights, levels)
    bent = (short > 0) & (short < width)
    return _features(block, np.where(bent, _margins(block, step, levels), 0.0), levels) * c / width


def _newton_step(slope: np.ndarray, diagonal: np.ndarray, near: np.ndarray, kept: np.ndarray, bend: Callable) -> np.ndarray:
    """The step down ``slope``; ``near`` is the curvature of the ``kept`` features, ``bend`` multiplies by all of it."""
    def roughly(target: np.ndarray) -> np.ndarray:
        found = target / diagonal
        found[kept] = np.linalg.solve(near, target[kept])
        return found

    rest = -slope
    toward = roughly(rest)
    if len(kept) == len(slope):
        return toward
    step, size = np.zeros(len(slope)), rest @ toward
    enough = 1e-4 * size
    for _ in range(CONJUGATE_STEPS):
        bent = bend(toward)
        length = size / (toward @ bent)
        step = step + length * toward
        rest = rest - length * bent
        straight = roughly(rest)
        left = rest @ straight
        if left <= enough:
            break
        toward, size = straight + left / size * toward, left
    return step


def _along(block: tuple, weights: np.ndarray, step: np.ndarray, levels: int, width: float, c: float) -> np.ndarray:
    """The block's smoothed loss at each step length, and without a step."""
    sign = block[2]
    short = 1.0 - sign * _margins(block, weights, levels)
    change = sign * _margins(block, step, levels)
    return np.array([_smooth(short - s * change, width, c).sum() for s in [*STEPS, 0.0]])


def _summed(blocks: RDD, function: Callable, *args) -> np.ndarray:
    return blocks.map(lambda block: function(block, *args)).treeReduce(np.add)


def _all_summed(blocks: RDD, function: Callable, *args) -> tuple:
    return blocks.map(lambda block: function(block, *args)).treeReduce(lambda a, b: tuple(map(np.add, a, b)))


def fit(rows: DataFrame, levels: int, numbers: int, c: float = 1.0, tolerance: float = 5e-4,
        max_steps: int = 500, most: int = HEAD) -> np.ndarray:
    """Weights of ``levels`` indicators, then of the numbers, then the intercept, which isn't penalised.

    ``rows`` has ``hot array<int>`` (positions of its indicators, -1 for none), ``numbers array<double>`` and ``sign``
    (-1 or 1). They minimise half the squared weights plus ``c`` times the sum of hinge losses, to within
    ``tolerance`` of the least value. ``most`` indicators at most enter the matrix of curvature.
    Without rows all weights are 0; with one class alone only the intercept isn't.
    """
    weights = np.zeros(levels + numbers + 1)
    signs = [row["sign"] for row in rows.select("sign").distinct().collect()]
    if len(signs) < 2:
        weights[-1] = sum(signs)
        return weights
    blocks = rows.select("hot", "numbers", "sign").rdd.mapPartitions(lambda part: _blocks(part, ROWS_PER_BLOCK))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    penalty = np.append(np.ones(len(weights) - 1), 0.0)
    width = 16.0
    try:
        often = _summed(blocks, lambda block: _features(block, np.ones(len(block[2])), levels))[:levels]
        head = np.sort(np.argsort(-often, kind="stable")[:most])
        kept = np.append(head, np.arange(levels, len(weights)))
        for _ in range(max_steps):
            pull, (hinge, slopes), diagonal, near = _all_summed(blocks, _shape, weights, levels, head, width, c)
            inner = 0.5 * (penalty * weights) @ weights
            reached = inner + hinge
            bound = slopes - 0.5 * pull[:-1] @ pull[:-1] - abs(pull[-1]) * (1.0 + abs(weights[-1]))
            if reached - bound <= tolerance * reached:
                return weights
            slope = penalty * weights + pull
            flat = penalty + 1e-9 * (1.0 + diagonal)
            step = _newton_step(slope, diagonal + flat, near + np.diag(flat[kept]), kept, lambda toward: (
                flat * toward + _summed(blocks, _bend, weights, toward, levels, width, c)))
            if -slope @ step <= 1e-11 * reached:
                width /= 4.0
                continue
            losses = _summed(blocks, _along, weights, step, levels, width, c)
            tried = [0.5 * (penalty * (weights + s * step)) @ (weights + s * step) for s in [*STEPS, 0.0]] + losses
            best = int(np.argmin(tried))
            if best == len(STEPS):
                width /= 4.0
            else:
                weights = weights + STEPS[best] * step
    finally:
        blocks.unpersist()
    raise RuntimeError(f"the SVM is not within {tolerance:.2%} of its optimum after {max_steps} steps")
