"""Singular values and right singular vectors of a square matrix by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal, differential quotient-difference
steps with safe shifts find its singular values to high relative accuracy, and twisted
factorisations give the vectors. Matrices here are as wide as an embedding.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
_NEGLIGIBLE = 1e-30
# Vectors of values closer than this are made orthogonal to each other.
_CLOSE = 1e-3


def singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and the right
    singular vectors as columns in the same order."""
    diagonal, above, right = bidiagonal(matrix)
    size = np.abs(diagonal).max(initial=0) + np.abs(above).max(initial=0)
    if size == 0:
        return np.zeros(len(matrix)), right
    # A zero on the diagonal has no factorisation; one this small changes nothing.
    diagonal = np.where(np.abs(diagonal) < _EPS * size / 8, _EPS * size / 8, diagonal)
    cuts = np.flatnonzero(np.abs(above) < _EPS * size / 8) + 1
    values, vectors = np.zeros(0), np.zeros(matrix.shape)
    for first, last in zip([0, *cuts], [*cuts, len(diagonal)], strict=True):
        a, b = diagonal[first:last], above[first:last - 1]
        found = np.sort(squared_values(a, b))[::-1]
        vectors[first:last, len(values):len(values) + len(found)] = twisted_vectors(a, b, found)
        values = np.concatenate([values, found])
    order = np.argsort(-values, kind="stable")
    return values[order], right @ vectors[:, order]


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper neighbour diagonal of the matrix between reflections, and
    the product of those applied from the right."""
    a, right = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a)):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:])
        for rows in (a[k:, k + 1:], right[:, k + 1:]):
            rows -= 2 * np.outer(rows @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection leaves only the first entry of ``x``."""
    length = np.linalg.norm(x)
    if length == 0:
        return np.zeros(len(x))
    v = x / length
    v[0] += np.copysign(1, v[0])
    return v / np.linalg.norm(v)


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix, in any order.

    Each step without shift also gives the trace of the inverse, whose reciprocal lies
    below the smallest value. So every shift is safe, and close once one value is
    much smaller than the rest.
    """
    found, parts = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            cut = next((k for k, x in enumerate(e) if x <= _NEGLIGIBLE * (shifted + min(q[k], q[k + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, steps = _shifted(q, e, 0.0)
            shift = 1 / sum(1 / d for d in steps) if min(steps) > 0 else 0.0
            for safe in (shift * (1 - 1e-14), shift * (1 - 1e-8)):
                moved = _shifted(q, e, safe)
                if min(moved[0]) >= 0:
                    q, e, shifted = moved[0], moved[1], shifted + safe
                    break
        found.append(shifted + q[0])
    return found


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference step that lowers all values by ``shift``."""
    d = q[0] - shift
    new_q, new_e, steps = [], [], [d]
    for k, x in enumerate(e):
        total = d + x
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(x * ratio)
        d = d * ratio - shift
        steps.append(d)
    return [*new_q, d], new_e, steps


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix without zeros, as columns."""
    vectors = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values.tolist()):
        forward, backward, twist = _factors(diagonal, above, value)
        vectors[:, k] = _solve(forward, backward, twist)
        near = vectors[:, :k][:, values[:k] - value <= _CLOSE * values[:k]]
        for start in range(len(diagonal) + 1):
            rest = vectors[:, k] - near @ (near.T @ vectors[:, k])
            rest -= near @ (near.T @ rest)
            if (length := np.linalg.norm(rest)) > 0.1:
                vectors[:, k] = rest / length
                break
            # Values that agree to the last bits share their vectors' plane: twist elsewhere.
            vectors[:, k] = _solve(forward, backward, (twist + 1 + start) % len(diagonal))
    return vectors


def _factors(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[list[float], list[float], int]:
    """Multipliers of the factorisations from the top and from the bottom of the
    squared matrix less ``value``, and where the two meet with the smallest pivot."""
    d, low = (diagonal ** 2).tolist(), (above / diagonal[:-1]).tolist()
    tiny = _EPS * _EPS * max(d)
    forward, top = [], [-value]
    for k, x in enumerate(low):
        pivot = (top[-1] + d[k]) or tiny
        forward.append(d[k] * x / pivot)
        top.append(forward[-1] * x * top[-1] - value)
    backward, bottom = [], [d[-1] - value]
    for k in range(len(low) - 1, -1, -1):
        ratio = d[k] / ((d[k] * low[k] ** 2 + bottom[-1]) or tiny)
        backward.append(low[k] * ratio)
        bottom.append(bottom[-1] * ratio - value)
    pivots = np.abs(np.array(top) + np.array(bottom[::-1]) + value)
    return forward, backward[::-1], int(np.argmin(pivots))


def _solve(forward: list[float], backward: list[float], twist: int) -> np.ndarray:
    """Unit vector of a twisted factorisation, started where the halves meet."""
    z = np.zeros(len(forward) + 1)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -forward[k] * z[k + 1]
    for k in range(twist, len(backward)):
        z[k + 1] = -backward[k] * z[k]
    return z / np.linalg.norm(z)
