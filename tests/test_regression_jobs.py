"""Tests for regression job outputs, resuming interrupted fits and handling invalid requests."""

import pytest

from tallyfit.jobs.fit_requests import process_fit_requests
from tallyfit.jobs.model_store import load_models, save_models
from tallyfit.jobs.regression import (
    fit_and_predict,
    fit_save_and_score,
    resume_fit,
    start_resumable_fit,
)
from tallyfit.ml.linear_model import LinearModel
from tallyfit.ml.linear_regressor import LinearRegressor
from tallyfit.operators.linear_evaluation import filter_valid_models
from tallyfit.sources.tables import SCHEMAS, create_local_dataframe, read_table
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark, odd_dir):
    return read_table(spark, odd_dir, "design_rows")


def regressor(**params):
    return LinearRegressor.mini_batch(numFeatures=55, handleInvalid="skip", **params)


def test_fit_and_predict_overwrites_all_outputs(spark, rows, tmp_path):
    for max_iter in (9, 4):
        predictions_df = fit_and_predict(
            rows, "row_id", regressor(maxIter=max_iter), str(tmp_path)
        )
    model = LinearModel.load(f"{tmp_path}/model")
    assert_rows_equal(
        predictions_df, model.transform(rows).select("row_id", "prediction").collect()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/weights"), model.weights_table(spark).collect()
    )
    assert spark.read.parquet(f"{tmp_path}/history").count() == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert dict(quarantine_df.groupBy("reason").count().collect()) == {
        "missing_vector": 1,
        "wrong_width": 4,
        "non_finite_element": 4,
        "missing_label": 1,
        "non_finite_label": 2,
    }


def test_fit_save_and_score_saves_params_and_quarantined_rows(spark, odd_dir, tmp_path):
    points_df = read_table(spark, odd_dir, "packed_points").dropDuplicates(["point_id"])
    params = {"numFeatures": 3, "stepSize": 0.02, "outputCol": "estimate"}
    scored_df = fit_save_and_score(
        points_df, "point_id", LinearRegressor(**params), str(tmp_path)
    )
    assert scored_df.columns == ["point_id", "estimate"]
    assert LinearRegressor.load(f"{tmp_path}/regressor").getStepSize() == 0.02
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 11


def test_resumed_fit_matches_uninterrupted_fit(rows, tmp_path):
    estimator = regressor(loss="MAE", penalty="l2", maxIter=12, stepSize=0.05)
    with pytest.raises(FileNotFoundError):
        resume_fit(rows, str(tmp_path))
    stopped_model = start_resumable_fit(
        rows, estimator, str(tmp_path), save_every=5, stop_after=4
    )
    assert stopped_model.getOrDefault("stepsDone") == 4
    uncommitted_checkpoint = regressor(maxIter=12, firstStep=9)
    uncommitted_checkpoint.save(f"{tmp_path}/v{99:012d}-interrupted/content")
    resumed_model = resume_fit(rows, str(tmp_path))
    uninterrupted_model = estimator.fit(rows)
    assert resumed_model.getWeights() == pytest.approx(
        uninterrupted_model.getWeights(), abs=1e-14
    )


def test_failed_requests_do_not_block_other_requests(spark, rows, tmp_path):
    requests_df = create_local_dataframe(
        spark,
        SCHEMAS["fit_requests"],
        [
            (1, "MSE", "l1", True, 0.002, None, 5, 3),
            (2, "HUBER", "none", False, -1.0, None, None, None),
            (3, "MSE", "none", False, 1e9, None, None, None),
        ],
    )
    weights_df = process_fit_requests(rows, requests_df, regressor(), str(tmp_path))
    failures = dict(spark.read.parquet(f"{tmp_path}/failures").collect())
    saved_model = LinearModel.load(f"{tmp_path}/models/1")
    assert dict(weights_df.groupBy("request_id").count().collect()) == {
        1: 55,
        2: 1,
        3: 55,
    }
    assert failures.pop(2) == 'unknown loss "HUBER"; lr is not a positive number'
    assert "stopped being finite" in failures.pop(3) and not failures
    assert [
        saved_model.getOrDefault(name) for name in ("solverUsed", "maxBatches")
    ] == ["minibatch", 3]
    assert [folder.name for folder in (tmp_path / "models").iterdir()] == ["1"]


def test_model_store_requires_explicit_overwrite(spark, odd_dir, tmp_path):
    models_df = filter_valid_models(read_table(spark, odd_dir, "linear_models"), 55)
    save_models(models_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_models(models_df, str(tmp_path))
    save_models(models_df, str(tmp_path), overwrite=True)
    assert_rows_equal(
        load_models(models_df, str(tmp_path)), models_df.collect(), tolerance=0
    )
