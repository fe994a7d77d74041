"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A
polynomial that damps the unwanted part of the spectrum and grows rapidly above it is applied to a
block of vectors via its three-term recurrence, with one matrix product per degree. The block is
then orthonormalised by QR and rotated by Rayleigh-Ritz, until the requested pairs converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the covariance matrix by a block of column vectors.
MatMulFn = Callable[[np.ndarray], np.ndarray]

_MIN_GUARD_VECTORS = 16
_FIRST_DEGREE, _MAX_DEGREE = 2, 16
# If the filter amplified one column more than this, the others would be lost to rounding error.
_MAX_GAIN = 1e9


class RitzPairs(NamedTuple):
    """Ritz ``values`` in descending order, orthonormal ``vectors`` and covariance ``products``."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, basis: np.ndarray, products: np.ndarray) -> RitzPairs:
        """Compute the Rayleigh-Ritz eigenpair approximations for an orthonormal basis."""
        projected = basis.T @ products
        values, rotation = np.linalg.eigh((projected + projected.T) / 2)
        return cls(
            values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]
        )

    @property
    def residuals(self) -> np.ndarray:
        """Residual norms, which bound each Ritz value's distance to a true eigenvalue."""
        return np.linalg.norm(self.products - self.vectors * self.values, axis=0)

    def first(self, n: int) -> RitzPairs:
        """Return the ``n`` pairs with the largest values."""
        return RitzPairs(self.values[:n], self.vectors[:, :n], self.products[:, :n])


def compute_top_eigenpairs(
    matmul: MatMulFn, dim: int, n_pairs: int, tolerance: float
) -> RitzPairs:
    """Compute the ``n_pairs`` leading eigenpairs.

    A pair has converged when its residual is at most ``tolerance`` times the largest eigenvalue.
    Converged pairs are locked and excluded from filtering. If the requested pairs lie in a cluster
    wider than the block, the residuals stall and the block size is doubled to ensure termination.
    """
    rng = np.random.default_rng(0)

    def compute_ritz_pairs(*blocks: np.ndarray) -> RitzPairs:
        basis = np.linalg.qr(np.hstack(blocks)).Q
        return RitzPairs.of(basis, matmul(basis))

    block_size = min(dim, n_pairs + max(_MIN_GUARD_VECTORS, n_pairs // 2))
    pairs = initial_pairs = compute_ritz_pairs(rng.normal(size=(dim, block_size)))
    lower_bound = 0.0
    degree = _FIRST_DEGREE
    last_error = math.inf
    while True:
        errors = pairs.residuals[:n_pairs]
        threshold = tolerance * abs(pairs.values[0])
        if errors.max() <= threshold or len(pairs.values) == dim:
            return pairs.first(n_pairs)
        if pairs.values[-1] <= lower_bound:
            lower_bound = 0.0
        stalled = degree == _MAX_DEGREE and errors.max() > last_error / 2
        n_locked = int(np.argmax(errors > threshold))
        last_error = errors.max()

        interval = _DampedInterval.below(pairs, lower_bound)
        stable_degree = interval.degree_for(pairs.values[n_locked], _MAX_GAIN)
        required_degree = (
            interval.degree_for(pairs.values[n_pairs - 1], 10 * last_error / threshold)
            + 1
        )
        filtered = _apply_chebyshev_filter(
            matmul,
            pairs,
            n_locked,
            interval,
            min(degree, stable_degree, required_degree),
        )
        extra_vectors = rng.normal(size=(dim, len(pairs.values) if stalled else 0))
        pairs = compute_ritz_pairs(pairs.vectors[:, :n_locked], filtered, extra_vectors)
        if degree == _FIRST_DEGREE:
            lower_bound = _estimate_min_eigenvalue(initial_pairs, pairs)
        degree = min(2 * degree, _MAX_DEGREE)


class _DampedInterval(NamedTuple):
    """The unwanted part of the spectrum, which the filter maps to [-1, 1]."""

    centre: float
    radius: float

    @classmethod
    def below(cls, pairs: RitzPairs, lower_bound: float) -> _DampedInterval:
        radius = (
            max(pairs.values[-1] - lower_bound, pairs.values[0] * np.finfo(float).eps)
            / 2
        )
        return cls(lower_bound + radius, radius)

    def degree_for(self, eigenvalue: float, gain: float) -> int:
        """Return the highest degree that amplifies ``eigenvalue`` by at most ``gain``.

        The gain is measured relative to the damped interval.
        """
        distance = max((eigenvalue - self.centre) / self.radius, 1 + 1e-12)
        return int(math.acosh(gain) / math.acosh(distance))


def _apply_chebyshev_filter(
    matmul: MatMulFn,
    pairs: RitzPairs,
    n_locked: int,
    interval: _DampedInterval,
    degree: int,
) -> np.ndarray:
    """Apply the Chebyshev polynomial of the covariance matrix to the unlocked vectors."""
    locked = pairs.vectors[:, :n_locked]

    def shift_and_deflate(vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        shifted = (products - interval.centre * vectors) / interval.radius
        return shifted - locked @ (locked.T @ shifted)

    previous = pairs.vectors[:, n_locked:]
    current = shift_and_deflate(previous, pairs.products[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return current


def _estimate_min_eigenvalue(*iterates: RitzPairs) -> float:
    """Estimate the spectrum's lower bound as the smallest joint Ritz value minus its residual.

    For the nearly flat spectra of embeddings, this takes about half as many passes as a bound of
    zero. The caller detects an overestimate from the block's smallest Ritz value and discards it.
    """
    vectors = np.hstack([pairs.vectors for pairs in iterates])
    products = np.hstack([pairs.products for pairs in iterates])
    basis, singular_values, vt = np.linalg.svd(vectors, full_matrices=False)
    rank_mask = singular_values > 1e-6
    joint_pairs = RitzPairs.of(
        basis[:, rank_mask], products @ vt[rank_mask].T / singular_values[rank_mask]
    )
    return max(0.0, joint_pairs.values[-1] - joint_pairs.residuals[-1])
