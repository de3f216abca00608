"""Evaluate a table of linear models against a table of training rows.

Models are rows of ``model_id`` and ``weights``, with no intercept. They are sent to the tasks one
page at a time and applied with a single matrix product. Each page takes one scan of the data, and
no vectors are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyfit.functions.vectors import is_valid_vector
from tallyfit.operators.arrow_tasks import to_list_array, to_matrix, map_batches
from tallyfit.operators.losses import LOSSES
from tallyfit.operators.paging import apply_by_page


def filter_valid_models(models_df: DataFrame, width: int) -> DataFrame:
    """Return the models that have exactly ``width`` weights, all finite."""
    return models_df.filter(is_valid_vector("weights", width))


def get_latest_model(models_df: DataFrame, width: int) -> Row | None:
    """Return the valid model with the highest ``model_id``, or None if there is none."""
    return filter_valid_models(models_df, width).orderBy(desc("model_id")).first()


def _apply_by_model_page(
    models_df: DataFrame, width: int, page_fn: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    return apply_by_page(
        filter_valid_models(models_df, width).select("model_id", "weights"), page_fn
    )


def _models_to_arrays(page: list[Row], width: int) -> tuple[np.ndarray, np.ndarray]:
    model_ids = np.array([model.model_id for model in page], dtype=np.int64)
    return model_ids, np.array([model.weights for model in page]).reshape(
        len(page), width
    )


def _predict(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    # Unlike BLAS, einsum gives equal rows bit-identical results at any position, preserving ties.
    return np.einsum("rf,mf->rm", to_matrix(batch["features"]), weights)


def reduce_predictions(
    df: DataFrame,
    models_df: DataFrame,
    width: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``reduce_fn`` to rows of ``keep_cols, model_id, prediction``.

    ``reduce_fn`` runs once per page of models, so it must not aggregate across models.
    """
    predictions_field = StructField("predictions", ArrayType(DoubleType()))
    schema = StructType([*(df.schema[name] for name in keep_cols), predictions_field])

    def reduce_page(page: list[Row]) -> DataFrame:
        model_ids, weights = _models_to_arrays(page, width)

        def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            predictions = to_list_array(_predict(batch, weights))
            return batch.append_column("predictions", predictions).select(schema.names)

        model_ids_sql = f"array({', '.join(map(str, model_ids))})::array<bigint>"
        explode_sql = f"inline(arrays_zip({model_ids_sql}, predictions)) AS (model_id, prediction)"
        predictions_df = map_batches(
            df.select("features", *keep_cols), predict_batch, schema
        )
        return reduce_fn(predictions_df.selectExpr(*keep_cols, explode_sql))

    return _apply_by_model_page(models_df, width, reduce_page)


def _reduce_residuals(
    df: DataFrame,
    models_df: DataFrame,
    width: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    def reduce_with_residual(predictions_df: DataFrame) -> DataFrame:
        return reduce_fn(
            predictions_df.selectExpr("*", "prediction - label AS residual")
        )

    return reduce_predictions(
        df, models_df, width, reduce_with_residual, ["label", *keep_cols]
    )


def compute_mean_errors(
    df: DataFrame, models_df: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse`` and ``mae`` per model and key."""

    def aggregate_errors(residuals_df: DataFrame) -> DataFrame:
        return residuals_df.groupBy("model_id", *keys).agg(
            expr("count(*) AS n"),
            expr("avg(residual * residual) AS mse"),
            expr("avg(abs(residual)) AS mae"),
        )

    return _reduce_residuals(df, models_df, width, aggregate_errors, keys)


def compute_objectives(df: DataFrame, models_df: DataFrame, width: int) -> DataFrame:
    """Return :func:`compute_mean_errors` plus each model's ``penalty`` and ``objective``.

    These are based on the model's ``loss`` and ``reg`` columns, and are null for unknown names.
    """
    penalty_sql = """CASE reg
        WHEN 'none' THEN 0D
        WHEN 'l1' THEN aggregate(weights, 0D, (total, w) -> total + abs(w))
        WHEN 'l2' THEN aggregate(weights, 0D, (total, w) -> total + w * w)
    END"""
    objective_sql = "penalty + CASE loss WHEN 'MSE' THEN mse WHEN 'MAE' THEN mae END"
    penalties_df = models_df.selectExpr("model_id", "loss", f"{penalty_sql} AS penalty")
    return (
        compute_mean_errors(df, models_df, width)
        .join(penalties_df, "model_id")
        .selectExpr(
            "model_id", "n", "mse", "mae", "penalty", f"{objective_sql} AS objective"
        )
    )


def compute_gradients(
    df: DataFrame, models_df: DataFrame, width: int, loss: str
) -> DataFrame:
    """Compute the gradient of the ``'MSE'`` or ``'MAE'`` loss as ``model_id, pos, gradient``."""
    loss_derivative = LOSSES[loss].slope

    def compute_page_gradients(page: list[Row]) -> DataFrame:
        model_ids, weights = _models_to_arrays(page, width)

        def sum_partition_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n = np.zeros_like(model_ids)
            sums = np.zeros_like(weights)
            for batch in filter(len, batches):
                features = to_matrix(batch["features"])
                sums += (
                    loss_derivative(weights @ features.T - batch["label"].to_numpy())
                    @ features
                )
                n += len(features)
            yield pa.record_batch(
                [model_ids, n, to_list_array(sums)], ["model_id", "n", "sums"]
            )

        return (
            df.select("features", "label")
            .mapInArrow(
                sum_partition_gradients, "model_id bigint, n bigint, sums array<double>"
            )
            .filter("n > 0")
            .selectExpr("model_id", "n", "posexplode(sums) AS (pos, total)")
            .groupBy("model_id", "pos")
            .agg(expr("sum(total) / sum(n) AS gradient"))
        )

    return _apply_by_model_page(models_df, width, compute_page_gradients)


def get_largest_residuals(
    df: DataFrame, models_df: DataFrame, width: int, key: str, top_k: int
) -> DataFrame:
    """Return each model's ``top_k`` rows by absolute residual, breaking ties by lowest ``key``.

    Each Arrow batch is prefiltered to its local top k, which must contain any global top-k rows.
    Spark then applies the limit within each task, so it shuffles ``top_k`` rows per model and task.
    """
    residual_schema = StructType.fromDDL(
        "model_id bigint, prediction double, residual double"
    )
    schema = StructType([df.schema[key], *residual_schema])
    rank = row_number().over(
        Window.partitionBy("model_id").orderBy(-F.abs("residual"), key)
    )

    def rank_page(page: list[Row]) -> DataFrame:
        model_ids, weights = _models_to_arrays(page, width)

        def select_batch_top_k(batch: pa.RecordBatch) -> pa.RecordBatch:
            predictions = _predict(batch, weights)
            residuals = predictions - batch["label"].to_numpy()[:, None]
            abs_errors = np.abs(residuals)
            cutoff_idx = max(0, batch.num_rows - top_k)
            row_idx, model_idx = np.nonzero(
                abs_errors >= np.partition(abs_errors, cutoff_idx, axis=0)[cutoff_idx]
            )
            columns = [
                model_ids[model_idx],
                predictions[row_idx, model_idx],
                residuals[row_idx, model_idx],
            ]
            return pa.record_batch([batch[key].take(row_idx), *columns], schema.names)

        return (
            map_batches(df.select(key, "features", "label"), select_batch_top_k, schema)
            .select("model_id", rank.alias("place"), key, "prediction", "residual")
            .filter(col("place") <= top_k)
        )

    return _apply_by_model_page(models_df, width, rank_page)


def compute_error_quantiles(
    df: DataFrame,
    models_df: DataFrame,
    width: int,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each model's absolute error percentiles, with rank error up to ``n / accuracy``."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = (
        f"percentile_approx(abs(residual), array({fractions_sql}), {accuracy})"
    )
    quantile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {quantiles_sql})"
    )

    def estimate_quantiles(residuals_df: DataFrame) -> DataFrame:
        return (
            residuals_df.groupBy("model_id")
            .agg(expr("count(*) AS n"), expr(f"{quantile_map_sql} AS errors"))
            .selectExpr("model_id", "explode(errors) AS (pct, abs_error)", "n")
            .select("model_id", "pct", "n", "abs_error")
        )

    return _reduce_residuals(df, models_df, width, estimate_quantiles)
