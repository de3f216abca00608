"""Exact least squares and ridge regression using distributed tall-skinny QR (TSQR).

The normal equations square the condition number, so they lose features with a large magnitude and
small variance, such as timestamps. The ``R`` factor of ``[features, label] = Q R`` holds the same
information at full precision and is the same size as the Gram matrix. Two factors are merged by
stacking them and factoring again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.operators.arrow_tasks import to_matrix, sum_arrays
from tallyfit.operators.cross_products import check_matrix_size

# Relative singular value cutoff for collinearity, applied after scaling features to unit norm.
# Exactly collinear features leave about 1e-14 of rounding error, regardless of row count.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RowFactor:
    """The square R ``factor`` of ``n`` rows, which preserves their squared error at any weights."""

    n: int
    factor: np.ndarray

    def __add__(self, other: "RowFactor") -> "RowFactor":
        return RowFactor(self.n + other.n, _compute_r_factor(self.factor, other.factor))

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the sum of squared residuals at ``weights``."""
        return float(np.sum((self.factor @ np.append(weights, -1.0)) ** 2))

    def solve(self, ridge: float | np.ndarray = 0.0) -> np.ndarray:
        """Return the minimum-norm minimiser of squared error plus ``sum(ridge * weights**2)``."""
        width = len(self.factor) - 1
        penalty = np.sqrt(np.broadcast_to(ridge, width))[:, None] * np.eye(
            width, width + 1
        )
        augmented = np.vstack([self.factor, penalty])
        whitened, basis, null_space = _decompose(augmented[:, :-1])
        weights = basis @ (whitened.T @ augmented[:, -1])
        null_basis, _ = np.linalg.qr(null_space)
        return weights - null_basis @ (null_basis.T @ weights)

    def whitening(self) -> np.ndarray:
        """Return a basis that makes the features orthonormal, excluding collinear directions."""
        return _decompose(self.factor[:, :-1])[1]


def compute_qr_factor(df: DataFrame, width: int) -> RowFactor:
    """Compute the R factor of the training rows in a single pass, without shuffling them."""
    check_matrix_size(width)

    # The accumulator's first row holds the row count; the remaining rows hold the R factor.
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack(
            [to_matrix(batch["features"]), batch["label"].to_numpy()]
        )
        acc[0] += len(augmented)
        acc[1:] = _compute_r_factor(acc[1:], augmented)

    def merge(acc: np.ndarray, other: np.ndarray) -> None:
        acc[0] += other[0]
        acc[1:] = _compute_r_factor(acc[1:], other[1:])

    shape = (width + 2, width + 1)
    result = sum_arrays(df.select("features", "label"), shape, accumulate, merge=merge)
    return RowFactor(int(result[0, 0]), result[1:])


def _compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")


def _decompose(features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return orthonormal ``U``, a basis ``B`` with ``features @ B = U``, and the null space.

    Rank is determined after scaling, so a feature is never dropped just for having a small scale.
    """
    if not np.isfinite(features).all():
        raise OverflowError(
            "the lengths of the features overflow; scale the features down"
        )
    norms = np.hypot.reduce(features, axis=0)
    norms[norms == 0] = 1.0
    u, singular_values, vt = np.linalg.svd(features / norms, full_matrices=False)
    rank_mask = singular_values > RANK_TOLERANCE * singular_values[0]
    basis = vt[rank_mask].T / singular_values[rank_mask]
    return u[:, rank_mask], basis / norms[:, None], vt[~rank_mask].T / norms[:, None]
