"""Queries on packed points ``[x0, x1, x2, y]``: linear models with an intercept.

A point is valid for training if it has exactly those four elements, all finite, and valid for
scoring if its first three are finite. Rows are not deduplicated.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.splits import TRAIN, split_by_key
from tallyfit.jobs.regression import fit_save_and_score
from tallyfit.ml.linear_regressor import LinearRegressor
from tallyfit.operators.descent import Descent, descend
from tallyfit.operators.grouped_ridge import fit_ridge_per_key
from tallyfit.operators.training_rows import (
    NoTrainingRowsError,
    unpack_valid_rows,
    with_bias,
)
from tallyfit.plans.fitting import (
    POINT_WIDTH,
    build_deployed_point_model,
    fit_weights_table,
)
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import create_local_dataframe, read_table

LEARNING_RATES = (0.001, 0.01, 0.1)
SWEEP_STEPS = 200
MIN_SOURCE_POINTS = 10

_PREDICTIONS_BY_SOURCE = """
    SELECT source_id,
           count(*) AS points,
           count(prediction) AS scored,
           avg(prediction) AS mean_prediction,
           min(prediction) AS min_prediction,
           max(prediction) AS max_prediction
    FROM (SELECT source_id, predict_point(features) AS prediction FROM {points})
    GROUP BY source_id
"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packed_points")


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack_valid_rows(_read_points(spark, data_dir), POINT_WIDTH)


def _build_regressor(**params) -> LinearRegressor:
    return LinearRegressor(
        numFeatures=POINT_WIDTH, handleInvalid="skip", init="zeros", **params
    )


def unpack_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid points into columns: three features, the constant ``bias`` and the label."""
    feature_names = [*(f"x{i}" for i in range(POINT_WIDTH)), "bias"]
    feature_exprs = [f"features[{i}] AS {name}" for i, name in enumerate(feature_names)]
    return with_bias(_read_training_rows(spark, data_dir)).selectExpr(
        "point_id", *feature_exprs, "label"
    )


def full_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model by full-batch gradient descent and return its weights, intercept last.

    Starts from zero weights and runs at most 200 steps at learning rate 0.01.
    """
    return fit_weights_table(_build_regressor(), _read_points(spark, data_dir))


def fitted_model_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model at learning rate 0.1 and return its training and holdout error metrics."""
    points = _read_points(spark, data_dir).withColumn("split", split_by_key("point_id"))
    try:
        model = _build_regressor(stepSize=0.1).fit(
            points.filter(points["split"] == TRAIN)
        )
    except NoTrainingRowsError:
        return create_local_dataframe(
            spark, "split string, n bigint, mse double, mae double"
        )
    return model.errors(points, ["split"])


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE after each of 200 full-batch steps at three learning rates, in one pass."""
    schema = "rate double, steps_done int, mse double"
    # Each step records the loss before its update, so the final loss needs one extra step.
    descents = [
        Descent(np.zeros(POINT_WIDTH + 1), r, SWEEP_STEPS + 1) for r in LEARNING_RATES
    ]
    try:
        descend(with_bias(_read_training_rows(spark, data_dir)), descents)
    except NoTrainingRowsError:
        return create_local_dataframe(spark, schema)
    loss_rows = [
        (
            descent.step_size,
            step,
            descent.history[step].loss if step < descent.step else math.inf,
        )
        for descent in descents
        for step in range(SWEEP_STEPS + 1)
    ]
    return create_local_dataframe(spark, schema, loss_rows)


def per_source_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge weights and MSE for each source with at least ten valid points."""
    models = fit_ridge_per_key(
        _read_training_rows(spark, data_dir),
        ["source_id"],
        POINT_WIDTH,
        min_rows=MIN_SOURCE_POINTS,
    )
    weight_exprs = [f"weights[{i}] AS w{i}" for i in range(POINT_WIDTH)]
    return models.selectExpr("source_id", "n", *weight_exprs, "intercept", "mse")


def packed_fit_save_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline at learning rate 0.1, save and reload it, then score every point."""
    regressor = _build_regressor(stepSize=0.1)
    output_path = create_scratch_folder(spark, "packed-fit").path
    return fit_save_and_score(
        _read_points(spark, data_dir), "point_id", regressor, output_path
    )


def score_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point, labeled or not, with the deployed model."""
    scored = build_deployed_point_model().transform(_read_points(spark, data_dir))
    return scored.select("point_id", "prediction")


def score_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the deployed model as a SQL function and aggregate its predictions per source."""
    build_deployed_point_model().register(spark, "predict_point")
    return spark.sql(_PREDICTIONS_BY_SOURCE, points=_read_points(spark, data_dir))
