"""Fit a small ridge regression model for each grouping key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyfit.operators.arrow_tasks import to_list_array, to_matrix, map_batches

_FIT_RESULT_SCHEMA = "weights array<double>, intercept double, mse double"


def fit_ridge_per_key(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    ridge: float = 1.0,
    min_rows: int = 1,
) -> DataFrame:
    """Return ``n``, ``weights``, ``intercept`` and ``mse`` per key with at least ``min_rows`` rows.

    The weights minimise the sum of squared errors plus ``ridge`` times their squared L2 norm; the
    intercept is not penalised. Rows are never collected per key: they are partially aggregated to
    means and covariances before the shuffle, so a hot key does not skew it.
    """
    if not ridge > 0:
        raise ValueError(f"ridge strength must be positive, got {ridge}")
    terms = [*(f"features[{i}]" for i in range(width)), "label"]
    row_idx, col_idx = np.triu_indices(width + 1)
    means_sql = ", ".join(f"avg({term})" for term in terms)
    covariances_sql = ", ".join(
        f"covar_pop({terms[i]}, {terms[j]})" for i, j in zip(row_idx, col_idx)
    )
    moments_df = (
        df.groupBy(*keys)
        .agg(
            expr("count(*) AS n"),
            expr(f"array({means_sql}) AS means"),
            expr(f"array({covariances_sql}) AS upper"),
        )
        .filter(col("n") >= min_rows)
    )

    def solve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        covariance = np.empty((batch.num_rows, width + 1, width + 1))
        covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = to_matrix(
            batch["upper"]
        )
        shrinkage = (ridge / batch["n"].to_numpy())[:, None, None] * np.eye(width)
        weights = np.linalg.solve(
            covariance[:, :-1, :-1] + shrinkage, covariance[:, :-1, -1:]
        )
        augmented_weights = np.column_stack(
            [weights[:, :, 0], np.full(batch.num_rows, -1.0)]
        )
        intercept = -np.einsum("ki,ki->k", augmented_weights, to_matrix(batch["means"]))
        mse = np.einsum(
            "ki,kij,kj->k", augmented_weights, covariance, augmented_weights
        ).clip(min=0.0)
        return (
            batch.select([*keys, "n"])
            .append_column("weights", to_list_array(weights[:, :, 0]))
            .append_column("intercept", pa.array(intercept))
            .append_column("mse", pa.array(mse))
        )

    passthrough_fields = [moments_df.schema[name] for name in (*keys, "n")]
    return map_batches(
        moments_df,
        solve_batch,
        StructType([*passthrough_fields, *StructType.fromDDL(_FIT_RESULT_SCHEMA)]),
    )
