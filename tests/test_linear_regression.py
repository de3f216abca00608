"""Tests for LinearRegressor and LinearModel: solvers, params, scoring and persistence."""

import itertools
import math
import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, randn

from tallyfit.jobs.regression import fit_and_predict, start_resumable_fit
from tallyfit.ml.linear_model import LinearModel
from tallyfit.ml.linear_regressor import (
    DivergenceError,
    LinearRegressor,
    fit_regressors,
)
from tallyfit.operators import arrow_tasks, cross_products
from tallyfit.operators.descent import passes
from tallyfit.operators.least_deviations import fit_least_deviations
from tallyfit.operators.training_rows import NoTrainingRowsError
from tallyfit.sources.tables import SCHEMAS, create_local_dataframe
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan

TRUE_WEIGHTS = [0.3, 1.2, -0.5, 0.95]
LOSSES_AND_PENALTIES = list(itertools.product(["MSE", "MAE"], ["none", "l1", "l2"]))


def make_design_df(spark, features, labels, keys=None):
    rows = zip(
        keys or range(len(labels)),
        np.asarray(features, float),
        np.asarray(labels, float),
    )
    return create_local_dataframe(spark, SCHEMAS["design_rows"], rows)


def make_regression_problem(rows=95, width=12):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(rows, width))
    return features, features @ rng.normal(size=width) + rng.standard_t(3, rows)


@pytest.fixture(scope="module")
def four_rows(spark):
    return make_design_df(spark, [[1, 0], [0, 1], [1, 1], [2, 1]], [1, 2, 3, 5])


@pytest.fixture(scope="module")
def noise_free(spark):
    """Return Gaussian features with a label ``y`` that is an exact linear function of them."""
    feature_cols = [randn(i * 100).alias(f"x{i}") for i in range(3)]
    features_df = spark.range(0, 100_000, 1, 4).select(feature_cols)
    return features_df.withColumn(
        "y", expr("0.3D * x0 + 1.2D * x1 - 0.5D * x2 + 0.95D")
    )


def test_saved_pipeline_recovers_true_weights(noise_free, tmp_path):
    assembler = VectorAssembler(inputCols=noise_free.columns, outputCol="packed")
    regressor = (
        LinearRegressor(stepSize=0.1).setInputCol("packed").setOutputCol("packed")
    )
    Pipeline(stages=[assembler, regressor]).save(f"{tmp_path}/unfitted")
    fitted = Pipeline.load(f"{tmp_path}/unfitted").fit(noise_free)
    fitted.write().overwrite().save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    assert loaded.stages[1].getWeights() == fitted.stages[1].getWeights()
    assert loaded.stages[1].getWeights() == pytest.approx(TRUE_WEIGHTS, abs=1e-5)
    assert (
        loaded.transform(noise_free).selectExpr("max(abs(packed - y))").first()[0]
        < 1e-5
    )


def test_full_batch_descent_stops_when_summed_gradient_is_within_tolerance(noise_free):
    model = LinearRegressor(stepSize=0.1).fit(
        noise_free.selectExpr("array(*) AS features")
    )
    assert 50 < model.getOrDefault("stepsDone") < 200
    assert [*model.coefficients, model.intercept] == pytest.approx(
        TRUE_WEIGHTS, abs=1e-8
    )


def test_single_step_and_closed_form_fits_match_hand_computed_weights(four_rows):
    one_step = {
        "solver": "batch",
        "maxIter": 1,
        "stepSize": 0.1,
        "initialWeights": [1, 1],
    }
    cases = [
        (one_step, [1.25, 1.2]),
        ({**one_step, "penalty": "l2"}, [1.05, 1.0]),
        ({**one_step, "penalty": "l2", "penaltyWeight": 0.5}, [1.15, 1.1]),
        ({**one_step, "loss": "MAE", "penalty": "l1"}, [0.975, 0.975]),
        ({"solver": "exact"}, [4 / 3, 2.0]),
        ({"solver": "exact", "penalty": "l2"}, [26 / 19, 28 / 19]),
    ]
    models = fit_regressors(
        four_rows, [LinearRegressor.mini_batch(**params) for params, _ in cases]
    )
    assert [model.getWeights() for model in models] == [
        pytest.approx(w) for _, w in cases
    ]
    assert models[1].history == [(1, 0, 4, 1.5, 2.0, 3.5)]


def test_constant_feature_shares_weight_with_intercept_on_large_input(spark):
    df = spark.range(0, 500_000, 1, 1).selectExpr(
        "array(0.1D, id % 7, 2 * (id % 7) + 101) AS v"
    )
    model = LinearRegressor(inputCol="v", solver="exact").fit(df)
    assert model.getWeights() == pytest.approx([10, 2, 100])


def test_mini_batches_cycle_with_partial_last_batch(four_rows):
    model = LinearRegressor.mini_batch(batchSize=3, maxIter=3).fit(four_rows)
    assert [step[:3] for step in model.history] == [(1, 0, 3), (2, 1, 1), (3, 0, 3)]


def test_intercept_is_not_penalised(four_rows):
    params = {
        "fitIntercept": True,
        "penalty": "l2",
        "solver": "exact",
        "ridgeAlpha": 1e12,
    }
    model = LinearRegressor.mini_batch(**params).fit(four_rows)
    assert model.getWeights() == pytest.approx([0, 0, 2.75], abs=1e-9)


@pytest.mark.parametrize(("loss", "penalty"), LOSSES_AND_PENALTIES)
def test_exact_solver_falls_back_to_mini_batch_without_closed_form(loss, penalty):
    regressor = LinearRegressor.mini_batch(solver="exact", loss=loss, penalty=penalty)
    has_closed_form = loss == "MSE" and penalty != "l1"
    assert regressor.effective_solver == ("exact" if has_closed_form else "minibatch")


@pytest.mark.parametrize(
    ("limits", "steps"),
    [
        pytest.param([], 60, id="in few passes"),
        pytest.param([], 2, id="without reaching the last batch"),
        pytest.param(
            [(passes, "MAX_LOOKAHEAD_STEPS", 5)], 12, id="with a short lookahead"
        ),
        pytest.param(
            [(passes, "LARGE_BATCH_CELLS_PER_SLOT", 0)], 6, id="as a large table"
        ),
        pytest.param(
            [(cross_products, "MAX_MATRIX_BYTES", 0)], 6, id="as a wide table"
        ),
        pytest.param([(arrow_tasks, "MAX_FAN_IN", 2)], 6, id="with many partitions"),
    ],
)
def test_all_execution_strategies_match_reference_descent(
    spark, monkeypatch, limits, steps
):
    for limit in limits:
        monkeypatch.setattr(*limit)
    features, labels = make_regression_problem()
    df = make_design_df(spark, features, labels, [2**62 + 100 * i for i in range(95)])
    common_params = {
        "stepSize": 0.05,
        "maxIter": steps,
        "batchSize": 30,
        "initialWeights": [0.5] * 12,
    }
    regressors = [
        LinearRegressor.mini_batch(loss=loss, penalty=penalty, **common_params)
        for loss, penalty in LOSSES_AND_PENALTIES
    ]
    models = fit_regressors(df.repartition(5), regressors)
    for model, (loss, penalty) in zip(models, LOSSES_AND_PENALTIES):
        options = {
            "loss": loss,
            "penalty": penalty,
            "rate": 0.05,
            "steps": steps,
            "batch_size": 30,
        }
        expected = brute_force.descend(features, labels, [0.5] * 12, **options)
        assert model.getWeights() == pytest.approx(expected, abs=1e-12)


@pytest.fixture
def rows_read(monkeypatch):
    """Record each descent pass as a partition-pruned scan ("batch") or a full scan ("all")."""
    original_batch_sums = passes._batch_sums
    scans = []

    def spy_batch_sums(rows, *args):
        is_pruned = re.search(
            r"PartitionFilters: \[[^]]*folder", get_physical_plan(rows)
        )
        scans.append("batch" if is_pruned else "all")
        return original_batch_sums(rows, *args)

    monkeypatch.setattr(passes, "_batch_sums", spy_batch_sums)
    return scans


def test_descent_matches_reference_when_speculation_does_not_converge(spark, rows_read):
    noise = np.random.default_rng(5).uniform(-5000, 5000, (1000, 56))
    params = {"loss": "MAE", "penalty": "l1"}
    regressor = LinearRegressor.mini_batch(
        maxIter=80, initialWeights=[0.5] * 55, **params
    )
    model = regressor.fit(
        make_design_df(spark, noise[:, :55], noise[:, 55]).coalesce(2)
    )
    expected = brute_force.descend(
        noise[:, :55],
        noise[:, 55],
        [0.5] * 55,
        rate=0.001,
        steps=80,
        batch_size=30,
        **params,
    )
    assert model.getWeights() == pytest.approx(expected, abs=1e-9)
    assert set(rows_read[: passes.PATIENCE]) == {"all"}
    assert set(rows_read[passes.PATIENCE :]) == {"batch"}


def test_long_fit_does_not_change_scan_strategy_of_short_fit(
    spark, monkeypatch, rows_read
):
    monkeypatch.setattr(passes, "LARGE_BATCH_CELLS_PER_SLOT", 0)
    regressors = [
        LinearRegressor.mini_batch(loss="MAE", batchSize=30, maxIter=n) for n in (3, 60)
    ]
    fit_regressors(make_design_df(spark, *make_regression_problem()), regressors)
    assert rows_read.count("batch") == 3 and 0 < rows_read.count("all") < 20


def test_default_batch_size_covers_all_rows(spark):
    columns = "id AS row_id", "array(1D) AS features", "if(id < 9000, 0D, 1e6) AS label"
    df = spark.range(50_000).selectExpr(*columns)
    regressors = [
        LinearRegressor.mini_batch(init="zeros", batchSize=size) for size in (None, 30)
    ]
    auto_model, fixed_model = fit_regressors(df, regressors)
    assert (
        auto_model.getWeights()[0] > 1e5
        and auto_model.getOrDefault("visitedRows") == 50_000
    )
    assert (
        fixed_model.getWeights() == [0]
        and fixed_model.getOrDefault("visitedRows") == 9000
    )


def test_resumed_fit_uses_same_batches_as_uninterrupted_fit(spark, tmp_path):
    df = make_design_df(spark, *make_regression_problem(rows=500, width=2))
    regressor = LinearRegressor.mini_batch(maxIter=5)
    resumed_model = start_resumable_fit(df, regressor, str(tmp_path), save_every=3)
    assert resumed_model.getWeights() == pytest.approx(
        regressor.fit(df).getWeights(), abs=1e-12
    )


def test_short_first_row_does_not_determine_feature_count(spark, tmp_path):
    features_expr = "if(id = 0, array(1D), array(1D, id % 7)) AS features"
    df = spark.range(5000).selectExpr("id AS row_id", features_expr, "1D AS label")
    scored_df = fit_and_predict(
        df, "row_id", LinearRegressor.mini_batch(), str(tmp_path)
    )
    assert scored_df.filter("prediction IS NULL").collect() == [(0, None)]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_model_reports_error_metrics_with_and_without_intercept(four_rows):
    base_model = LinearModel.from_weights([1, 1], labelCol="label")
    assert (base_model.mse(four_rows), base_model.mae(four_rows)) == (1.5, 1.0)
    intercept_model = LinearModel.from_weights([1, 1], 1.0, handleInvalid="skip")
    packed_df = four_rows.selectExpr(
        "row_id % 2 AS side", "features || array(label) AS features"
    )
    assert_rows_equal(
        intercept_model.errors(packed_df, ["side"]),
        [(0, 2, 0.5, 0.5), (1, 2, 0.5, 0.5)],
    )
    assert (
        intercept_model.mse(four_rows, "label") == 0.5
        and intercept_model.mae(four_rows) is None
    )


@pytest.mark.parametrize(
    "case", ["exact fit", "wild labels", "wild features", "more columns"]
)
def test_least_deviations_is_near_optimal_with_valid_lower_bound(spark, case):
    features, labels = make_regression_problem(
        rows=8 if case == "more columns" else 120
    )
    if case == "exact fit":
        labels = features.sum(axis=1)
    if case == "wild labels":
        labels[:3] = [1e9, -1e7, 1e5]
    if case == "wild features":
        features[:2] *= 1e4
    fit = fit_least_deviations(make_design_df(spark, features, labels), 12)
    min_mae = brute_force.estimate_min_mae(features, labels)
    assert fit.mae == pytest.approx(np.abs(features @ fit.weights - labels).mean())
    assert fit.lower_bound <= min_mae + 1e-9 and fit.mae <= 1.009 * min_mae + 1e-6


def test_newton_solver_is_robust_to_outlier(spark):
    points = [([x, 1000.0 if x == 7 else 2 * x + 1],) for x in map(float, range(200))]
    df = create_local_dataframe(spark, "features array<double>", points)
    model = LinearRegressor(loss="MAE", solver="newton").fit(df)
    assert model.getWeights() == pytest.approx([2, 1], abs=0.1)
    with pytest.raises(ValueError, match="absolute loss"):
        LinearRegressor(solver="newton")


def test_divergence_raises_descriptive_error(four_rows):
    with pytest.raises(DivergenceError, match="stopped being finite at step"):
        LinearRegressor(labelCol="label", stepSize=1e6).fit(four_rows)


@pytest.mark.parametrize(
    "settings",
    [
        {"loss": "mse"},
        {"penalty": "l1 "},
        {"stepSize": math.nan},
        {"batchSize": 0},
        {"tol": -1},
    ],
)
def test_constructor_rejects_invalid_params(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        LinearRegressor(**settings)


def test_constructor_rejects_unknown_param():
    with pytest.raises(TypeError, match="no setting named rate"):
        LinearRegressor(rate=0.1)


@pytest.mark.parametrize(
    ("column", "error"), [("absent", ValueError), ("label", TypeError)]
)
def test_fit_and_transform_reject_invalid_input_column(four_rows, column, error):
    with pytest.raises(error, match=column):
        LinearRegressor(inputCol=column, numFeatures=1).fit(four_rows)
    with pytest.raises(error, match=column):
        LinearModel.from_weights([1.0], inputCol=column).transform(four_rows)


def test_invalid_rows_raise_unless_handle_invalid_is_skip(spark):
    df = create_local_dataframe(
        spark, "features array<double>", [([1.0, 2.0],), ([math.nan, 2.0],)]
    )
    with pytest.raises(Exception, match="cannot fit a row: non_finite_element"):
        LinearRegressor().fit(df)
    with pytest.raises(Exception, match="cannot score a vector"):
        LinearModel.from_weights([1.0]).transform(df).collect()
    assert (
        LinearRegressor(handleInvalid="skip").fit(df).getOrDefault("trainingRows") == 1
    )
    with pytest.raises(NoTrainingRowsError):
        LinearRegressor(handleInvalid="skip", numFeatures=5).fit(df)


def test_duplicate_keys_across_batch_boundary_raise(spark):
    df = make_design_df(spark, [[1], [2], [3], [4]], [1, 2, 3, 4], keys=[1, 2, 2, 3])
    with pytest.raises(ValueError, match="unique"):
        LinearRegressor.mini_batch(batchSize=2).fit(df)


@pytest.mark.parametrize("width", [3, 300])
def test_narrow_and_wide_model_predictions_match_numpy(spark, width):
    features, _ = make_regression_problem(5, width)
    model = LinearModel.from_weights(features[0], 2.5, labelCol="label")
    scored_df = model.transform(make_design_df(spark, features, np.zeros(5)))
    assert_rows_equal(
        scored_df.select("row_id", "prediction"),
        enumerate(features @ features[0] + 2.5),
    )


def test_register_replaces_existing_sql_function(spark):
    query = "SELECT estimate(array(1D, 2D, 99D)), estimate(array(1D)), estimate(null)"
    for intercept in (0.5, -1.0):
        model = LinearModel.from_weights([2, 3], intercept, handleInvalid="skip")
        model.register(spark, "estimate")
        assert_rows_equal(spark.sql(query), [(8 + intercept, None, None)])
    with pytest.raises(ValueError, match="identifier"):
        LinearModel.from_weights([1.0]).register(spark, "no spaces")


def test_copy_preserves_uid_and_does_not_mutate_original():
    regressor = LinearRegressor(maxIter=7)
    copied = regressor.copy({regressor.stepSize: 0.5})
    assert (copied.uid, copied.getMaxIter(), copied.getStepSize()) == (
        regressor.uid,
        7,
        0.5,
    )
    assert regressor.getStepSize() == 0.01


def test_model_save_load_round_trip_is_bit_exact(spark, tmp_path):
    path = f"{tmp_path}/model"
    model = LinearModel.from_weights(
        [0.1 + 0.2, -0.0, 5e-324], loss="MAE", penalty=None
    )
    LinearModel.from_weights([1.0]).save(path)
    with pytest.raises(FileExistsError):
        model.save(path)
    model.write().overwrite().save(path)
    loaded = LinearModel.load(path)
    assert [w.hex() for w in loaded.getWeights()] == [
        w.hex() for w in model.getWeights()
    ]
    assert (loaded.uid, loaded.extractParamMap()) == (
        model.uid,
        model.extractParamMap(),
    )
    with pytest.raises(TypeError, match="not a LinearRegressor"):
        LinearRegressor.load(path)
