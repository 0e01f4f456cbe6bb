"""Matrix-free computation of a covariance matrix's leading eigenpairs by Chebyshev-filtered subspace iteration.

Each matrix product requires a pass over the data, so the solver minimizes their number. A Chebyshev polynomial stays
within [-1, 1] on the unwanted part of the spectrum and, above it, grows faster than any other such polynomial of the
same degree (Zhou and Saad, 2006). Each iteration filters a block of vectors with the three-term recurrence,
orthonormalizes it by QR and applies a Rayleigh-Ritz rotation, until the requested eigenpairs converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

# Eigenvalues below this fraction of the largest are numerically zero.
ZERO_EIGENVALUE_RTOL = 1e-14

# Minimum and target oversampling factors for the block. Extra vectors are cheap because I/O dominates each pass.
_LEAST_BLOCK_FACTOR, _BLOCK_FACTOR = 3, 8

_FIRST_DEGREE, _MAX_DEGREE = 5, 16
_FILTERS_PER_BLOCK = 8

# Maximum amplification ratio between requested vectors, so the least amplified keeps half its significant digits.
_MAX_IMBALANCE = 1e8

# Minimum gap between the damping interval and the last requested eigenvalue, relative to the interval's length.
# This keeps them separated even when eigenvalues are repeated.
_MARGIN = 0.02


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, their unit eigenvectors as columns, and the number of data passes used.

    Each entry of ``residuals`` bounds the distance from the corresponding value to a true eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


def leading_eigenpairs(
    matmul: MatMulFn, dim: int, k: int, tolerance: float, seed: int = 0
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of a positive semi-definite matrix, omitting zero eigenvalues.

    A pair has converged once its residual is at most ``tolerance`` times the geometric mean of its eigenvalue and
    the largest. If convergence stalls on clustered eigenvalues, the block size doubles, which guarantees termination.
    """
    rng = np.random.default_rng(seed)
    matrix = _LanczosOperator(matmul, rng.normal(size=(dim, 1)))
    block = rng.normal(size=(dim, _block_width(dim, k)))
    for iteration in count():
        values, block, products, residuals = _rayleigh_ritz(matrix, block)
        is_zero = values <= ZERO_EIGENVALUE_RTOL * values[0]
        thresholds = tolerance * np.sqrt(
            values[0] * np.where(is_zero, values[0], values)
        )
        unconverged = np.flatnonzero(residuals[:k] > thresholds[:k])
        if not len(unconverged) or block.shape[1] == dim:
            nonzero = np.flatnonzero(~is_zero[:k])
            return Eigenpairs(
                values[nonzero], block[:, nonzero], residuals[nonzero], matrix.passes
            )

        first, last = unconverged[0], unconverged[-1]
        interval = _DampingInterval.below(
            values, last, matrix.least_value() if iteration else 0.0
        )
        residual_ratio = (residuals / thresholds)[unconverged].max()
        max_degree = _MAX_DEGREE if iteration else _FIRST_DEGREE
        degree = min(
            interval.degree_for(values[first], values[last], residual_ratio), max_degree
        )
        block[:, first:] = _apply_chebyshev_filter(
            matrix,
            block[:, first:],
            products[:, first:],
            block[:, :first],
            interval,
            degree,
        )
        if (iteration + 1) % _FILTERS_PER_BLOCK == 0:
            block = np.hstack([block, rng.normal(size=block.shape)])[:, :dim]


def _block_width(dim: int, k: int) -> int:
    """Choose the block size. A wider block increases the spectral gap and needs fewer passes; ``dim // 2`` suffices."""
    return min(max(min(_BLOCK_FACTOR * k, dim // 2), _LEAST_BLOCK_FACTOR * k), dim)


class _LanczosOperator:
    """Linear operator that appends a Lanczos vector to each block to estimate the smallest eigenvalue without extra passes."""

    def __init__(self, matmul: MatMulFn, start_vector: np.ndarray) -> None:
        self.passes = 0
        self._product = matmul
        self._basis = start_vector / np.linalg.norm(start_vector)
        self._images = start_vector[:, :0]

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        lanczos_vector = self._basis[:, self._images.shape[1] :]
        products, lanczos_product = np.hsplit(
            self._product(np.hstack([block, lanczos_vector])), [block.shape[1]]
        )
        self._images = np.hstack([self._images, lanczos_product])
        extended_basis, _ = np.linalg.qr(np.hstack([self._basis, lanczos_product]))
        self._basis = np.hstack(
            [self._basis, extended_basis[:, self._basis.shape[1] :]]
        )
        return products

    def least_value(self) -> float:
        """Estimate the spectrum's lower bound as the smallest Ritz value minus its residual norm."""
        basis = self._basis[:, : self._images.shape[1]]
        values, rotation = np.linalg.eigh(basis.T @ self._images)
        return max(
            values[0]
            - np.linalg.norm((self._images - values[0] * basis) @ rotation[:, 0]),
            0.0,
        )


@dataclass(frozen=True)
class _DampingInterval:
    """The interval of the spectrum damped by the Chebyshev filter."""

    centre: float
    radius: float

    @classmethod
    def below(
        cls, values: np.ndarray, last_index: int, lower_estimate: float
    ) -> _DampingInterval:
        lower = lower_estimate if lower_estimate < values[-1] else 0.0
        upper = min(
            values[-1], values[last_index] - _MARGIN * (values[last_index] - lower)
        )
        radius = max(upper - lower, ZERO_EIGENVALUE_RTOL * values[0]) / 2
        return cls(lower + radius, radius)

    def degree_for(
        self, max_value: float, min_value: float, residual_ratio: float
    ) -> int:
        """Return the degree needed to reduce residuals by ``residual_ratio``, capped to respect ``_MAX_IMBALANCE``."""
        max_rate = self._log_growth(max_value)
        min_rate = self._log_growth(min_value)
        degree = math.ceil(math.acosh(2 * residual_ratio) / min_rate)
        return (
            degree
            if max_rate == min_rate
            else max(
                min(degree, int(math.log(_MAX_IMBALANCE) / (max_rate - min_rate))), 1
            )
        )

    def _log_growth(self, value: float) -> float:
        return math.acosh(max((value - self.centre) / self.radius, 1 + _MARGIN))


def _rayleigh_ritz(
    matrix: _LanczosOperator, block: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the block's Ritz values in descending order, Ritz vectors, their matrix products and residual norms."""
    basis, _ = np.linalg.qr(block)
    products = matrix @ basis
    projected = basis.T @ products
    values, rotation = np.linalg.eigh(projected)
    rotation = rotation[:, ::-1]
    residuals = np.linalg.norm((products - basis @ projected) @ rotation, axis=0)
    return values[::-1], basis @ rotation, products @ rotation, residuals


def _apply_chebyshev_filter(
    matrix: _LanczosOperator,
    block: np.ndarray,
    products: np.ndarray,
    locked: np.ndarray,
    interval: _DampingInterval,
    degree: int,
) -> np.ndarray:
    """Apply the matrix's Chebyshev polynomial to the block, deflating the converged ``locked`` vectors at each step."""

    def shift_and_deflate(
        vectors: np.ndarray, vector_products: np.ndarray
    ) -> np.ndarray:
        shifted = (vector_products - interval.centre * vectors) / interval.radius
        return shifted - locked @ (locked.T @ shifted)

    previous = block
    current = shift_and_deflate(block, products)
    for _ in range(degree - 1):
        scale = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * shift_and_deflate(current, matrix @ current) - previous,
        )
    return current
