"""Leading eigenvectors of a symmetric matrix: tridiagonal form, bisection, inverse iteration.

The matrix has one row per vector dimension, so its size depends on the
embedding model and never on the number of vectors.
"""

from __future__ import annotations

import numpy as np

# Neighbouring eigenvalues closer than this share of the matrix norm are treated as one cluster.
CLUSTER_GAP = 1e-3
_EPS = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    a = np.array(matrix, float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        x = a[k + 1:, k].copy()
        length = np.linalg.norm(x)
        if length == 0:
            continue
        v = x.copy()
        v[0] += np.copysign(length, x[0])
        v /= np.linalg.norm(v)
        # Two-sided update of the trailing block: H a H with H = I - 2 v v'.
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, x[0])
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of eigenvalues smaller than each value of ``at``: negative pivots of the shifted matrix (Sturm count)."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / _EPS)
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate([[0], off])):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection of the Gershgorin interval."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    rank = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(t - shift) x = right`` by elimination with row exchanges."""
    n = len(diagonal)
    upper = np.zeros((n, 3))  # each row's entries from its pivot on
    x = right.copy()
    row = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        following = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0])
        if abs(following[0]) > abs(row[0]):
            row, following = following, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < tiny:
            row[0] = tiny
        factor = following[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = np.array([following[1] - factor * row[1], following[2] - factor * row[2], 0.0])
    upper[-1] = row
    if abs(upper[-1, 0]) < tiny:
        upper[-1, 0] = tiny
    for i in range(n - 1, -1, -1):
        x[i] -= upper[i, 1] * (x[i + 1] if i + 1 < n else 0) + upper[i, 2] * (x[i + 2] if i + 2 < n else 0)
        x[i] /= upper[i, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Vectors of close eigenvalues are made orthogonal to each other after every
    step of inverse iteration, so a repeated eigenvalue gives a basis of its space.
    """
    diagonal, off, q = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    if norm == 0:
        return values, np.eye(len(matrix))[:k]
    random = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            start = i
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x), _EPS * norm)
            for _ in range(2):
                for other in vectors[start:i]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    return values, np.array(vectors) @ q.T
