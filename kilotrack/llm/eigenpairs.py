"""The largest eigenvalues of a symmetric matrix and their vectors, interval by interval.

The matrix is as wide as a vector is long, so it fits any machine. Each interval of
eigenvalues is found by itself: solving the matrix, shifted by complex numbers
around the interval, and summing the solutions keeps the parts of a few random
vectors that belong to eigenvalues inside. The signs of a factorisation tell how
many eigenvalues lie above a number, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Shifts on the upper half of the circle around an interval.
POINTS = 8
#: Eigenvalues that an interval holds at most, if they can be told apart.
HELD = 8

_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive ones among the pivots of the shifted matrix."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        sizes = np.abs(left)
        single = int(sizes.diagonal().argmax())
        row, column = np.unravel_index(sizes.argmax(), sizes.shape)
        if not sizes[row, column]:
            return above
        if row == column or sizes[single, single] >= _PIVOT * sizes[row, column]:
            own = [single]
            above += left[single, single] > 0
        else:
            own = [int(row), int(column)]  # this block has one positive and one negative eigenvalue
            above += 1
        rest = np.delete(np.arange(len(left)), own)
        side = left[np.ix_(rest, own)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(own, own)], side.T)
    return int(above)


def _between(matrix: np.ndarray, low: float, high: float) -> tuple[float, int] | None:
    """A number between the two that no eigenvalue is close to, and how many are above; None if there is no such gap."""
    for part in (0.5, 0.41, 0.59, 0.32, 0.68, 0.23, 0.77, 0.14, 0.86):
        shift, margin = low + part * (high - low), 1e-3 * (high - low)
        above = count_above(matrix, shift - margin)
        if above == count_above(matrix, shift + margin):
            return shift, above
    return None


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) of intervals that hold the ``wanted`` largest eigenvalues above rounding errors, and few others."""
    bound = float(np.abs(matrix).sum(1).max())
    floor = 1e-12 * bound
    open_, done = [(floor, 1.01 * bound, count_above(matrix, floor), 0)], []
    while open_:
        low, high, above_low, above_high = open_.pop()
        inside = above_low - above_high
        if not inside or above_high >= wanted:
            continue
        cut = _between(matrix, low, high) if inside > HELD and high - low > 1e-9 * bound else None
        if cut is None:
            done.append((low, high, inside))
        else:
            open_ += [(low, cut[0], above_low, cut[1]), (cut[0], high, cut[1], above_high)]
    return done


def _inside(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """Vectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    centre, radius, width = (low + high) / 2, (high - low) / 2, len(matrix)
    held, scale = min(width, 2 * count + 4), np.abs(matrix).sum(1).max()
    while True:
        vectors = rng.standard_normal((width, held))
        for _ in range(12):
            if held < width:
                turns = radius * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
                vectors = sum((turn * np.linalg.solve((centre + turn) * np.eye(width) - matrix, vectors)).real for turn in turns) / POINTS
            basis = np.linalg.qr(vectors)[0]
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ inner
            own = (values > low) & (values <= high)
            errors = np.linalg.norm(matrix @ vectors[:, own] - vectors[:, own] * values[own], axis=0)
            if own.sum() == count and (errors <= 1e-13 * width * scale).all():
                return vectors[:, own]
        if held == width:
            raise ArithmeticError(f"found {own.sum()} of {count} eigenvalues between {low} and {high}")
        held = min(width, 2 * held)


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the ``wanted`` largest eigenvalues, falling, and a unit vector for each as a column.

    Eigenvalues that are zero but for rounding are left out, so there may be
    fewer. A vector's largest entry is positive.
    """
    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    rng = np.random.default_rng(0)
    found = np.hstack([_inside(matrix, low, high, count, rng) for low, high, count in _intervals(matrix, wanted)])
    basis = np.linalg.qr(found)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ inner)[:, ::-1][:, :wanted]
    return values[::-1][:wanted], vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])] < 0, -1, 1)
