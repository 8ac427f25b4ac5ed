"""Eigenvectors of a symmetric matrix, refined from single to full double precision.

The start is an ordinary decomposition in 32-bit numbers. Every Ogita-Aishima step corrects all
vectors at once with a few matrix products in extended precision and roughly doubles the number of
right digits. Vectors whose eigenvalues are too close for that correction are turned among
themselves by a small decomposition of their own.
"""

from __future__ import annotations

import numpy as np

WIDE = np.longdouble


def _corrected(matrix: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One step: better vectors, their eigenvalues, the gap below which these can't be told apart, and the largest change."""
    residual = np.eye(x.shape[1], dtype=WIDE) - x.T @ x
    projected = x.T @ matrix @ x
    values = np.diag(projected) / (1 - np.diag(residual))
    off = projected - np.diag(values)
    close = 2 * (np.linalg.norm(off.astype(float), 2) + np.abs(values).max() * np.linalg.norm(residual.astype(float), 2))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > close
    change = np.where(apart, (projected + values[None, :] * residual) / np.where(apart, gap, 1), residual / 2)
    return x + x @ change, values, close, np.abs(change).max()


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Places of eigenvalues that follow each other in steps of at most ``close``."""
    order = np.argsort(values)
    return [c for c in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1) if len(c) > 1]


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns), by falling eigenvalue.

    Equal eigenvalues get some orthogonal vectors of their space. A matrix of zeros gets the unit
    vectors.
    """
    scale = np.abs(matrix).max() if matrix.size else 0
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    wide = matrix.astype(WIDE) / WIDE(scale)
    x = np.linalg.eigh(wide.astype(np.float32))[1].astype(WIDE)
    for step in range(steps):
        x, values, close, change = _corrected(wide, x)
        if step and change < 1e-9:  # what is left is of the order of its square
            break
        for places in _clusters(values, close):
            part = x[:, places]
            # Without the middle of the cluster, its small differences fill all digits of the sub-problem.
            middle = values[places].mean()
            inner = part.T @ (wide @ part - middle * part)
            size = np.abs(inner).max()
            if size:
                inner = (inner / size).astype(float)
                x[:, places] = part @ np.linalg.eigh((inner + inner.T) / 2)[1].astype(WIDE)
    x = x @ (3 * np.eye(len(x), dtype=WIDE) - x.T @ x) / 2  # right angles again between close vectors
    values = (x * (wide @ x)).sum(axis=0) / (x * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * WIDE(scale)).astype(float), x[:, order].astype(float)
