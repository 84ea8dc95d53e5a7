"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is 1 on eigenvectors above the shift and -1 on those below,
which gives the projectors onto both subspaces.  Each is split again until it holds a single
eigenvalue.  Polar factors come from the dynamically weighted Halley iteration, by QR alone.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues that differ by less than this share of the largest one count as equal.
EQUAL = 1e-13


def polar_factor(a: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without zero eigenvalues."""
    eye = np.eye(len(a))
    x = a / max(np.abs(a).sum(axis=0).max(), 1e-300)
    try:
        low = min(1.0, 1 / np.abs(np.linalg.inv(x)).sum(axis=0).max())  # no singular value is smaller
    except np.linalg.LinAlgError:
        low = 0.0
    low = max(low, 1e-16)
    for _ in range(rounds):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        first = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q = np.linalg.qr(np.vstack([np.sqrt(third) * x, eye]))[0]
        step = second / third * x + (first - second / third) / np.sqrt(third) * (q[:len(a)] @ q[len(a):].T)
        moved, x = np.abs(step - x).max(), (step + step.T) / 2
        low = min(1.0, low * (first + second * low**2) / (1 + third * low**2))
        if moved < 1e-14 * len(a):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the subspaces above and below a shift near the mean eigenvalue."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.abs(a - mean * np.eye(n)).max()
    start = np.random.default_rng(3).standard_normal((n, n))
    for attempt in range(20):  # an eigenvalue right at the shift has no sign: move the shift
        u = polar_factor(a - (mean + spread * attempt * (-1) ** attempt / 97) * np.eye(n))
        above = round(np.trace(u + np.eye(n)) / 2)
        if 0 < above < n and np.abs(u @ u - np.eye(n)).max() < 1e-9:
            break
    else:
        raise ArithmeticError("no shift parts the eigenvalues")
    parts = []
    for projector, columns in (((np.eye(n) + u) / 2, start[:, :above]), ((np.eye(n) - u) / 2, start[:, above:])):
        basis = np.linalg.qr(projector @ columns)[0]
        parts.append(np.linalg.qr(projector @ basis)[0])
    return parts[0], parts[1]


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = np.abs(matrix).max(initial=0)

    def vectors(a: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        if len(a) == 1 or np.abs(a - np.trace(a) / len(a) * np.eye(len(a))).max() <= EQUAL * size:
            return list(basis.T)
        found: list[np.ndarray] = []
        for part in _halves(a):
            if len(found) < most:
                inner = part.T @ a @ part
                found += vectors((inner + inner.T) / 2, basis @ part)
        return found

    columns = np.array(vectors(matrix, np.eye(len(matrix)))[:most]).T
    columns = np.linalg.qr(columns)[0]
    columns *= np.sign(columns[np.abs(columns).argmax(axis=0), range(columns.shape[1])])
    values = np.einsum("ik,ij,jk->k", columns, matrix, columns)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order]
