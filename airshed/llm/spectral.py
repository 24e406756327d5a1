"""Eigenvectors of a symmetric matrix by QDWH spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of a shifted symmetric matrix has eigenvalues 1 and -1, so it gives the spectral projector for the
eigenvalues above the shift. This yields two invariant subspaces, which are split recursively until each block is diagonal.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps

_MAX_SHIFT_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix by QR-based dynamically weighted Halley iteration.

    `lower_bound` bounds the singular values from below. It converges from machine epsilon to 1 in six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 5 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` of the largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Subspaces without a requested eigenvalue are not split
    further. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if not matrix.size:
        return np.empty(0), matrix
    vectors = _leading_eigenvectors(
        matrix, count, EPSILON * np.linalg.norm(matrix), np.random.default_rng(0)
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0)[None], axis=0
    )
    descending_order = np.argsort(-values, kind="stable")
    return (
        values[descending_order],
        (vectors * np.sign(largest_entries))[:, descending_order],
    )


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    bound_sq = lower_bound**2
    gamma = np.cbrt(4 * (1 - bound_sq) / bound_sq**2)
    a = np.sqrt(1 + gamma) + np.sqrt(
        2 - gamma + 2 * (2 - bound_sq) / (bound_sq * np.sqrt(1 + gamma))
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _leading_eigenvectors(
    block: np.ndarray, count: int, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    block = (block + block.T) / 2
    diagonal = np.diag(block)
    if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
        return np.eye(len(block))[:, np.argsort(-diagonal, kind="stable")[:count]]
    upper, lower = _split_spectrum(block, rng)
    subspaces = ((upper, count), (lower, count - upper.shape[1]))
    return np.hstack(
        [
            basis @ _leading_eigenvectors(basis.T @ block @ basis, n, tolerance, rng)
            for basis, n in subspaces
            if n > 0
        ]
    )


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift. Both are non-empty."""
    size, identity = len(block), np.eye(len(block))
    centred = block - np.trace(block) / size * identity
    tolerance = 20 * np.sqrt(size) * EPSILON * np.linalg.norm(centred)
    for shift in _candidate_shifts(centred, rng):
        sign = polar_factor(centred - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ initial_basis, mode="complete").Q, [rank]
            )
            if np.linalg.norm(lower.T @ centred @ upper) <= tolerance:
                return upper, lower
    raise ArithmeticError("No shift splits the spectrum")


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the median of the diagonal, followed by random shifts in case it coincides with an eigenvalue.

    The median tends to bisect the spectrum. The random shifts are close enough to the mean eigenvalue to have at least
    one eigenvalue on each side.
    """
    mean = np.trace(block) / len(block)
    radius = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield np.median(np.diag(block))
    yield from mean + radius * rng.uniform(-1, 1, _MAX_SHIFT_ATTEMPTS)
