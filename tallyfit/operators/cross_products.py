"""Cross-product sums, the sufficient statistics for a linear model with squared loss.

A single pass reduces any number of rows to a square matrix sized by the feature count, which gives
the squared error and its gradient at any weights. For exact solutions, see ``least_squares``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from tallyfit.operators.arrow_tasks import to_matrix, to_coo_triples, sum_arrays

# Up to this width the sums use SQL aggregates; wider rows use BLAS on Arrow batches.
MAX_SQL_WIDTH = 8
# Per-task memory limit for the matrices of one pass; enough for one matrix of width 5,700.
MAX_MATRIX_BYTES = 256 << 20
# Sparse rows are densified in blocks of this many cells.
DENSE_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class CrossProducts:
    """``totals[i, j]`` sums ``z[i] * z[j]`` over ``n`` rows, where ``z = [*features, label]``."""

    n: int
    totals: np.ndarray

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        return CrossProducts(self.n + other.n, self.totals + other.totals)

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the sum of squared residuals at ``weights``."""
        augmented_weights = np.append(weights, -1.0)
        return max(float(augmented_weights @ self.totals @ augmented_weights), 0.0)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of :meth:`squared_error` at ``weights``."""
        return 2.0 * (self.totals[:-1] @ np.append(weights, -1.0))

    def solve_ridge(self, reg_param: float) -> np.ndarray:
        """Return the weights that minimize ``squared_error + reg_param * ||weights||^2``.

        Intended for features such as counts, whose products sum without rounding error.
        """
        if not reg_param > 0:
            raise ValueError(f"ridge strength must be positive, got {reg_param}")
        gram = self.totals[:-1, :-1]
        return np.linalg.solve(
            gram + reg_param * np.eye(len(gram)), self.totals[:-1, -1]
        )


def matrices_within_limit(width: int, num_matrices: int = 1) -> bool:
    """Return whether ``num_matrices`` cross-product matrices fit within ``MAX_MATRIX_BYTES``."""
    return 8 * num_matrices * (width + 1) ** 2 <= MAX_MATRIX_BYTES


def check_matrix_size(width: int, num_matrices: int = 1) -> None:
    """Raise ``ValueError`` if the matrices exceed the limit in :func:`matrices_within_limit`."""
    if not matrices_within_limit(width, num_matrices):
        raise ValueError(
            f"{width} features are too many for cross products; fit by descent"
        )


def _unflatten(flat: np.ndarray, width: int) -> CrossProducts:
    return CrossProducts(int(flat[0]), flat[1:].reshape(width + 1, width + 1))


def _accumulate_rows(flat: np.ndarray, augmented: np.ndarray) -> None:
    flat[0] += len(augmented)
    flat[1:] += (augmented.T @ augmented).ravel()


def compute_cross_products(rows: DataFrame, width: int) -> CrossProducts:
    """Compute the cross products over all training rows."""
    if width > MAX_SQL_WIDTH:
        return compute_segment_cross_products(rows, width, edges=[])[0]
    terms = [*(f"features[{i}]" for i in range(width)), "label"]
    row_idx, col_idx = np.triu_indices(width + 1)
    sum_exprs = [
        f"coalesce(sum({terms[i]} * {terms[j]}), 0D)" for i, j in zip(row_idx, col_idx)
    ]
    ((n, *upper_triangle),) = rows.selectExpr("count(*)", *sum_exprs).collect()
    totals = np.zeros((width + 1, width + 1))
    totals[row_idx, col_idx] = totals[col_idx, row_idx] = upper_triangle
    return CrossProducts(n, totals)


def select_segment_columns(rows: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Select only the columns that :func:`sort_by_segment` reads."""
    return rows.selectExpr("features", "label", *(["key"] if edges else []))


def sort_by_segment(
    batch: pa.RecordBatch, edges: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's ``[features, label]`` matrix sorted by segment, and the segment offsets.

    Segment ``s`` contains the keys in the half-open range ``[edges[s - 1], edges[s])``.
    """
    augmented = np.column_stack(
        [to_matrix(batch["features"]), batch["label"].to_numpy()]
    )
    if not edges:
        return augmented, np.array([0, len(augmented)])
    segment_ids = np.searchsorted(edges, batch["key"].to_numpy(), side="right")
    order = np.argsort(segment_ids, kind="stable")
    return augmented[order], np.searchsorted(
        segment_ids[order], np.arange(len(edges) + 2)
    )


def compute_segment_cross_products(
    rows: DataFrame, width: int, edges: Sequence[int]
) -> list[CrossProducts]:
    """Compute cross products per ``key`` range between ascending ``edges``; no rows are shuffled."""
    check_matrix_size(width, len(edges) + 1)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented, offsets = sort_by_segment(batch, edges)
        for segment in np.flatnonzero(np.diff(offsets)):
            _accumulate_rows(
                total[segment], augmented[offsets[segment] : offsets[segment + 1]]
            )

    shape = (len(edges) + 1, 1 + (width + 1) ** 2)
    totals = sum_arrays(select_segment_columns(rows, edges), shape, accumulate)
    return [_unflatten(flat, width) for flat in totals]


def compute_sparse_cross_products(rows: DataFrame, width: int) -> CrossProducts:
    """Compute cross products for sparse ML vector ``features``, sent to workers in sparse form."""
    check_matrix_size(width)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for augmented in _iter_dense_blocks(batch, width):
            _accumulate_rows(total, augmented)

    sparse_df = rows.select(unwrap_udt("features").alias("features"), "label")
    return _unflatten(sum_arrays(sparse_df, (1 + (width + 1) ** 2,), accumulate), width)


def _iter_dense_blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    rows_per_block = max(1, DENSE_BLOCK_CELLS // width)
    for start in range(0, batch.num_rows, rows_per_block):
        block = batch.slice(start, rows_per_block)
        augmented = np.zeros((block.num_rows, width + 1))
        row_idx, col_idx, values = to_coo_triples(block["features"])
        augmented[row_idx, col_idx] = values
        augmented[:, width] = block["label"].to_numpy()
        yield augmented
