"""Least absolute deviations regression with a certified optimality gap.

Fixed-step gradient descent gives no bound on suboptimality. This solver minimises the smooth
approximation ``sqrt(r**2 + smoothing**2)`` of ``abs(r)``, and stops based on a lower bound from
linear programming duality: if ``u`` is orthogonal to every feature and ``abs(u) <= 1`` elementwise,
then the total absolute error is at least ``sum(u * r)`` for any weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.operators.arrow_tasks import to_matrix, sum_arrays
from tallyfit.operators.caching import cached
from tallyfit.operators.least_squares import compute_qr_factor
from tallyfit.operators.training_rows import NoTrainingRowsError

# Each pass tries these blends of the Newton (0) and iteratively reweighted least squares (1)
# Hessians. The last never increases the smoothed loss; the others are faster when they are stable.
BLEND_FACTORS = (0.01, 0.25, 1.0)
# The maximum leverage is bounded by this p-norm of all leverages, which tasks can compute as a sum.
LEVERAGE_NORM = 16


class LeastDeviationsFit(NamedTuple):
    """Fitted weights, their MAE over ``rows`` rows, and a lower bound on the optimal MAE."""

    weights: np.ndarray
    rows: int
    mae: float
    lower_bound: float
    passes: int


@dataclass(frozen=True)
class _CandidateStats:
    """Statistics from one pass at candidate weights. Derivatives are in whitened coordinates."""

    weights: np.ndarray
    absolute_loss: float
    smooth_loss: float
    aligned_loss: float
    max_leverage: float
    gradient: np.ndarray
    fitted_residual: np.ndarray
    newton_curvature: np.ndarray
    safe_curvature: np.ndarray

    def lower_bound(self) -> float:
        """Return the dual bound.

        ``u`` is the vector of smoothed loss derivatives minus its projection onto the features.
        """
        max_violation = np.sqrt(self.max_leverage) * np.linalg.norm(self.gradient)
        return float(
            (self.aligned_loss - self.gradient @ self.fitted_residual)
            / (1 + max_violation)
        )

    def successors(self, basis: np.ndarray) -> list[np.ndarray]:
        """Return the next candidate weights, one per blend factor."""
        hessians = [
            (1 - b) * self.newton_curvature + b * self.safe_curvature
            for b in BLEND_FACTORS
        ]
        return [
            self.weights - basis @ np.linalg.lstsq(h, self.gradient)[0]
            for h in hessians
        ]


def fit_least_deviations(
    df: DataFrame,
    width: int,
    relative_gap: float = 0.009,
    absolute_gap: float = 5e-7,
    max_passes: int = 200,
) -> LeastDeviationsFit:
    """Fit weights whose MAE is provably within ``relative_gap`` plus ``absolute_gap`` of optimal."""
    with cached(df.selectExpr("features", "label")) as training_df:
        qr_factor = compute_qr_factor(training_df, width)
        if qr_factor.n == 0:
            raise NoTrainingRowsError()
        basis = qr_factor.whitening()
        candidates = [qr_factor.solve()]
        rmse = np.sqrt(qr_factor.squared_error(candidates[0]) / qr_factor.n)
        smoothing = max(0.04 * rmse, absolute_gap)
        num_partitions, lower_bound = training_df.rdd.getNumPartitions(), 0.0
        for num_passes in range(1, max_passes + 1):
            candidate_stats = _evaluate_candidates(
                training_df, num_partitions, basis, candidates, smoothing
            )
            lower_bound = max(
                lower_bound,
                *(stats.lower_bound() / qr_factor.n for stats in candidate_stats),
            )
            best = min(candidate_stats, key=lambda stats: stats.smooth_loss)
            mae = best.absolute_loss / qr_factor.n
            if (
                mae <= (1 + relative_gap) * lower_bound + absolute_gap
                or basis.size == 0
            ):
                return LeastDeviationsFit(
                    best.weights, qr_factor.n, mae, lower_bound, num_passes
                )
            candidates = best.successors(basis)
            # Smoothing alone holds the bound below the loss; reduce it if it uses over half the gap.
            if best.aligned_loss < (1 - relative_gap / 2) * best.absolute_loss:
                smoothing = min(smoothing / 2, mae / 4)
    raise RuntimeError(
        f"after {max_passes} passes the error is {mae} and its lower bound {lower_bound}"
    )


def _evaluate_candidates(
    df: DataFrame,
    num_partitions: int,
    basis: np.ndarray,
    candidates: Sequence[np.ndarray],
    smoothing: float,
) -> list[_CandidateStats]:
    rank = basis.shape[1]

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        features = to_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        whitened = features @ basis
        leverage_power_sum = np.sum(
            np.einsum("ij,ij->i", whitened, whitened) ** LEVERAGE_NORM
        )
        for sums, weights in zip(acc, candidates):
            residuals = features @ weights - labels
            smoothed_abs = np.hypot(residuals, smoothing)
            slopes = residuals / smoothed_abs
            irls_design = whitened / np.sqrt(smoothed_abs)[:, None]
            newton_design = irls_design * (smoothing / smoothed_abs)[:, None]
            scalar_sums = [
                np.abs(residuals).sum(),
                smoothed_abs.sum(),
                slopes @ residuals,
                leverage_power_sum,
            ]
            array_sums = [
                slopes @ whitened,
                residuals @ whitened,
                newton_design.T @ newton_design,
                irls_design.T @ irls_design,
            ]
            sums += np.concatenate([scalar_sums, *array_sums], axis=None)

    shape = (len(candidates), 4 + (2 + 2 * rank) * rank)
    candidate_stats = []
    for weights, sums in zip(
        candidates, sum_arrays(df, shape, accumulate, num_partitions)
    ):
        absolute_loss, smooth_loss, aligned_loss, leverage_power_sum = sums[:4].tolist()
        vectors = sums[4:].reshape(2 + 2 * rank, rank)
        candidate_stats.append(
            _CandidateStats(
                weights,
                absolute_loss=absolute_loss,
                smooth_loss=smooth_loss,
                aligned_loss=aligned_loss,
                max_leverage=leverage_power_sum ** (1 / LEVERAGE_NORM),
                gradient=vectors[0],
                fitted_residual=vectors[1],
                newton_curvature=vectors[2 : 2 + rank],
                safe_curvature=vectors[2 + rank :],
            )
        )
    return candidate_stats
