"""Queries that fit, evaluate and apply linear models without an intercept on the design table.

A row is valid if it has exactly ``WIDTH`` finite features and a finite label. A saved model is
valid if it has exactly ``WIDTH`` finite weights. Invalid rows and models are skipped.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from tallyfit.functions.splits import TRAIN, split_by_key
from tallyfit.functions.vectors import is_valid_vector
from tallyfit.jobs.fit_requests import process_fit_requests
from tallyfit.jobs.model_store import build_design_model, load_models, save_models
from tallyfit.jobs.regression import fit_and_predict, resume_fit, start_resumable_fit
from tallyfit.ml.linear_model import HISTORY_SCHEMA
from tallyfit.ml.linear_regressor import LinearRegressor
from tallyfit.operators import linear_evaluation
from tallyfit.operators.batches import BatchConfig, assign_batches
from tallyfit.operators.cross_products import compute_cross_products
from tallyfit.operators.descent import Descent, descend_on_totals
from tallyfit.operators.least_deviations import fit_least_deviations
from tallyfit.operators.least_squares import compute_qr_factor
from tallyfit.operators.moments import summarize_array_elements, summarize
from tallyfit.operators.scaling import compute_standardized_cross_products
from tallyfit.operators.training_rows import (
    NoTrainingRowsError,
    filter_valid_rows,
    build_width_report,
)
from tallyfit.plans.fitting import fit_weights_table
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import create_local_dataframe, read_table, write_table

WIDTH = 55
# Mini-batch fits initialize all weights to one value and use at most 34 batches at any table size.
INITIAL_WEIGHT = math.log(2)
MAX_BATCHES = 34
RIDGE_STRENGTHS = (0, 1, 10, 100, 1000)
ERROR_PERCENTILES = (50, 90, 99)
TOP_RESIDUAL_COUNT = 100


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "design_rows")


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(_rows(spark, data_dir), WIDTH)


def _read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "linear_models")


def _build_regressor(**overrides) -> LinearRegressor:
    defaults = {
        "numFeatures": WIDTH,
        "handleInvalid": "skip",
        "maxBatches": MAX_BATCHES,
        "initialWeights": [INITIAL_WEIGHT] * WIDTH,
    }
    return LinearRegressor.mini_batch(**{**defaults, **overrides})


def vector_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feature vector width in both training tables.

    Also counts rows with null or non-finite features and flags the width of the first row.
    """
    design_report_df, packed_report_df = (
        build_width_report(
            read_table(spark, data_dir, table), "features", key_col
        ).select(lit(table).alias("table_name"), "*")
        for table, key_col in (("design_rows", "row_id"), ("packed_points", "point_id"))
    )
    return design_report_df.union(packed_report_df)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, variance and missing count for each feature and the label (last position)."""
    df = _rows(spark, data_dir).filter(size("features") == WIDTH)
    summary_df = summarize_array_elements(df, expr("concat(features, array(label))"))
    return summary_df.select("pos", "n", "missing", "mean", "var_pop")


def cyclic_batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid rows, assign them to batches of 30 and count their visits in 300 cyclic steps."""
    return assign_batches(
        _read_valid_rows(spark, data_dir), "row_id", BatchConfig(size=30), steps=300
    )


def normal_equation_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of the Gram matrix of features and label; results are additive."""
    sums = compute_cross_products(_read_valid_rows(spark, data_dir), WIDTH)
    index_pairs = zip(*np.triu_indices(WIDTH + 1)) if sums.n else ()
    entries = [(i, j, sums.totals[i, j], sums.n) for i, j in index_pairs]
    return create_local_dataframe(
        spark, "i int, j int, total double, n bigint", entries
    )


def exact_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares weights, using the minimum-norm solution if features are collinear."""
    return fit_weights_table(_build_regressor(solver="exact"), _rows(spark, data_dir))


def exact_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge weights that minimize the sum of squared errors plus their squared L2 norm."""
    return fit_weights_table(
        _build_regressor(solver="exact", penalty="l2"), _rows(spark, data_dir)
    )


def minibatch_mse_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights with 300 mini-batch steps on MSE loss."""
    return fit_weights_table(_build_regressor(), _rows(spark, data_dir)).drop("n")


def minibatch_mae_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights after 300 mini-batch steps on absolute loss, which outliers sway less."""
    return fit_weights_table(_build_regressor(loss="MAE"), _rows(spark, data_dir)).drop(
        "n"
    )


def minibatch_l1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights with 300 mini-batch steps on MSE loss with an L1 penalty."""
    return fit_weights_table(
        _build_regressor(penalty="l1"), _rows(spark, data_dir)
    ).drop("n")


def minibatch_l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights with 300 mini-batch steps on MSE loss with an L2 penalty."""
    return fit_weights_table(
        _build_regressor(penalty="l2"), _rows(spark, data_dir)
    ).drop("n")


def minibatch_mae_l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights after 300 mini-batch steps on absolute loss with an L2 penalty."""
    return fit_weights_table(
        _build_regressor(loss="MAE", penalty="l2"), _rows(spark, data_dir)
    ).drop("n")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch loss, penalty and objective before each step of :func:`minibatch_l2_fit`."""
    try:
        history_df = (
            _build_regressor(penalty="l2")
            .fit(_rows(spark, data_dir))
            .history_table(spark)
        )
    except NoTrainingRowsError:
        history_df = create_local_dataframe(spark, HISTORY_SCHEMA)
    return write_table(
        history_df.hint("rebalance"), create_scratch_folder(spark, "history").path
    )


def robust_fit_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's prediction by a mini-batch fit with absolute loss and an L1 penalty."""
    regressor = _build_regressor(loss="MAE", penalty="l1")
    output_path = create_scratch_folder(spark, "robust-fit").path
    return fit_and_predict(_rows(spark, data_dir), "row_id", regressor, output_path)


def fit_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for each request in closed form or by gradient descent, or mark it rejected."""
    requests_df = read_table(spark, data_dir, "fit_requests")
    output_path = create_scratch_folder(spark, "fit-requests").path
    return process_fit_requests(
        _rows(spark, data_dir), requests_df, _build_regressor(), output_path
    )


def resumed_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the latest model 50 more steps, stopping after step 20 and resuming from a checkpoint."""
    schema = "pos int, start_weight double, weight double"
    initial_model = linear_evaluation.get_latest_model(
        _read_models(spark, data_dir), WIDTH
    )
    if initial_model is None:
        return create_local_dataframe(spark, schema)
    df = _rows(spark, data_dir)
    checkpoint_path = create_scratch_folder(spark, "fit-state").path
    regressor = _build_regressor(initialWeights=initial_model.weights, maxIter=50)
    try:
        start_resumable_fit(
            df, regressor, checkpoint_path, save_every=30, stop_after=20
        )
    except NoTrainingRowsError:
        return create_local_dataframe(spark, schema)
    weights = resume_fit(df, checkpoint_path).getWeights()
    return create_local_dataframe(
        spark, schema, zip(range(WIDTH), initial_model.weights, weights)
    )


def converged_mae_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least absolute deviations, with ``mae`` guaranteed to be within 1% of the optimum."""
    schema = "pos int, weight double, n bigint, mae double"
    try:
        fit = fit_least_deviations(_read_valid_rows(spark, data_dir), WIDTH)
    except NoTrainingRowsError:
        return create_local_dataframe(spark, schema)
    weight_rows = [
        (pos, weight, fit.rows, fit.mae) for pos, weight in enumerate(fit.weights)
    ]
    return create_local_dataframe(spark, schema, weight_rows)


def scaled_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 200 full-batch gradient descent steps on standardized features.

    Returns the weights in both standardized and original units, with the intercept last.
    """
    schema = "pos int, scaled_weight double, weight double"
    try:
        totals, scaling = compute_standardized_cross_products(
            _read_valid_rows(spark, data_dir), WIDTH
        )
    except NoTrainingRowsError:
        return create_local_dataframe(spark, schema)
    descent = Descent(np.zeros(WIDTH + 1), step_size=0.01, max_steps=200)
    descend_on_totals(totals, [descent])
    weights = scaling.original_units(descent.weights)
    return create_local_dataframe(
        spark, schema, zip(range(WIDTH + 1), descent.weights, weights)
    )


def ridge_holdout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test errors at five ridge strengths: one pass to fit, one to evaluate."""
    df = _read_valid_rows(spark, data_dir).withColumn("split", split_by_key("row_id"))
    qr_factor = compute_qr_factor(df.filter(col("split") == TRAIN), WIDTH)
    model_rows = [
        (strength, qr_factor.solve(strength))
        for strength in RIDGE_STRENGTHS
        if qr_factor.n
    ]
    models_df = create_local_dataframe(
        spark, "model_id bigint, weights array<double>", model_rows
    )
    errors_df = linear_evaluation.compute_mean_errors(df, models_df, WIDTH, ["split"])
    return errors_df.selectExpr("int(model_id) AS alph", "split", "n", "mse", "mae")


def model_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's MSE, MAE and configured training objective."""
    df = _read_valid_rows(spark, data_dir)
    models_df = _read_models(spark, data_dir)
    return linear_evaluation.compute_objectives(df, models_df, WIDTH)


def mse_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE gradient for each saved model; it is zero at the optimum."""
    df = _read_valid_rows(spark, data_dir)
    models_df = _read_models(spark, data_dir)
    return linear_evaluation.compute_gradients(df, models_df, WIDTH, "MSE")


def mae_subgradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE subgradient for each saved model; a zero residual contributes 0."""
    df = _read_valid_rows(spark, data_dir)
    models_df = _read_models(spark, data_dir)
    return linear_evaluation.compute_gradients(df, models_df, WIDTH, "MAE")


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 100 rows by absolute error, to find outliers and bad labels."""
    df = _read_valid_rows(spark, data_dir)
    models_df = _read_models(spark, data_dir)
    return linear_evaluation.get_largest_residuals(
        df, models_df, WIDTH, "row_id", TOP_RESIDUAL_COUNT
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's median and tail absolute error, which mean metrics do not show."""
    df = _read_valid_rows(spark, data_dir)
    models_df = _read_models(spark, data_dir)
    return linear_evaluation.compute_error_quantiles(
        df, models_df, WIDTH, ERROR_PERCENTILES
    )


def predict_without_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid model's prediction for every row; null if the features are invalid."""
    latest_model = linear_evaluation.get_latest_model(
        _read_models(spark, data_dir), WIDTH
    )
    if latest_model is None:
        predictions_df = create_local_dataframe(
            spark, "row_id bigint, model_id bigint, prediction double"
        )
    else:
        scored_df = build_design_model(latest_model).transform(_rows(spark, data_dir))
        predictions_df = scored_df.selectExpr(
            "row_id", f"{latest_model.model_id}L AS model_id", "prediction"
        )
    return write_table(predictions_df, create_scratch_folder(spark, "predictions").path)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each valid model, then return its params and prediction statistics."""
    store_path = create_scratch_folder(spark, "model-store").path
    valid_models_df = linear_evaluation.filter_valid_models(
        _read_models(spark, data_dir), WIDTH
    )
    save_models(valid_models_df, store_path)
    loaded_models_df = load_models(valid_models_df, store_path)
    df = _rows(spark, data_dir).filter(is_valid_vector("features", WIDTH))
    prediction_stats_df = linear_evaluation.reduce_predictions(
        df,
        loaded_models_df,
        WIDTH,
        lambda scored_df: summarize(scored_df, "prediction", ["model_id"]),
    )
    return loaded_models_df.join(prediction_stats_df, "model_id", "left").selectExpr(
        "model_id",
        "loss",
        "reg",
        "coalesce(n, 0) AS scored",
        "mean AS mean_prediction",
        "var_pop AS var_prediction",
    )
