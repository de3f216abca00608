"""Standardize features so that a single step size works for all of them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.operators.arrow_tasks import to_matrix, sum_arrays
from tallyfit.operators.cross_products import CrossProducts
from tallyfit.operators.training_rows import NoTrainingRowsError

# Features are shifted by the median of this many rows before summing. Any point near the data works.
PIVOT_ROWS = 9


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and unit-variance scale factors. A constant feature has a factor of 0."""

    means: np.ndarray
    factors: np.ndarray

    def original_units(self, scaled_weights: np.ndarray) -> np.ndarray:
        """Convert standardized weights to the original feature scale. The intercept is last."""
        weights = scaled_weights[:-1] * self.factors
        return np.append(weights, scaled_weights[-1] - weights @ self.means)


def compute_standardized_cross_products(
    df: DataFrame, width: int
) -> tuple[CrossProducts, Scaling]:
    """Compute cross products of the standardized features, a constant 1 and the label in one pass.

    Feature means and variances come from the same sums, over all training rows. Features are first
    shifted by a pivot, which avoids precision loss for large values with low variance and makes a
    constant feature exactly 0.
    """
    head = df.select("features").take(PIVOT_ROWS)
    if not head:
        raise NoTrainingRowsError()
    pivot = np.median([row.features for row in head], axis=0)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        shifted = to_matrix(batch["features"]) - pivot
        augmented = np.column_stack(
            [shifted, np.ones(len(shifted)), batch["label"].to_numpy()]
        )
        total += augmented.T @ augmented

    sums = sum_arrays(
        df.select("features", "label"), (width + 2, width + 2), accumulate
    )
    n = sums[width, width]
    shifted_means = sums[width, :width] / n
    stddevs = np.sqrt(np.maximum(np.diag(sums)[:width] / n - shifted_means**2, 0.0))
    factors = np.divide(1.0, stddevs, out=np.zeros(width), where=stddevs > 0)
    transform = np.diag(np.append(factors, [1.0, 1.0]))
    transform[:width, width] = -shifted_means * factors
    cross_products = CrossProducts(int(n), transform @ sums @ transform.T)
    return cross_products, Scaling(pivot + shifted_means, factors)
