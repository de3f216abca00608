"""Tests for exact solvers on ill-conditioned features with a large offset and small variance.

Replicating every row does not change an unpenalised optimum, so each table is also tested with
its rows replicated 40 times.
"""

import numpy as np
import pytest

from tallyfit.operators import arrow_tasks
from tallyfit.operators.least_squares import compute_qr_factor
from tallyfit.plans import design, prices
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables

NUM_ROWS = 1000
FEATURE_OFFSET = 5e5
parametrize_copies = pytest.mark.parametrize("copies", [1, 40])


def make_ill_conditioned_problem(width, copies, *, paired):
    """Generate features and labels where the first feature has a large offset.

    The offset is cancelled by a second offset feature if ``paired``, otherwise by a constant one.
    """
    rng = np.random.default_rng(0)
    features = rng.normal(size=(NUM_ROWS, width))
    labels = features[:, :2] @ [3, -3 if paired else 1] + rng.normal(0, 0.1, NUM_ROWS)
    features[:, : 1 + paired] += FEATURE_OFFSET
    if not paired:
        features[:, -1] = 1
    return np.tile(features, (copies, 1)), np.tile(labels, copies)


def write_fit_inputs(output_dir, features, labels):
    rows = list(zip(range(len(labels)), features, labels))
    request = (1, "MSE", "l2", True, None, None, None, None)
    return write_tables(output_dir, {"design_rows": rows, "fit_requests": [request]})


def assert_weights(weights_df, expected):
    assert_rows_equal(
        weights_df.select("pos", "weight"), enumerate(expected), tolerance=1e-6
    )


def solve_least_squares(features, labels):
    return np.linalg.lstsq(features, labels, rcond=1e-15)[0]


@parametrize_copies
def test_least_squares_and_least_deviations_match_reference(spark, tmp_path, copies):
    features, labels = make_ill_conditioned_problem(design.WIDTH, copies, paired=False)
    data_dir = write_fit_inputs(tmp_path, features, labels)
    assert_weights(
        design.exact_least_squares(spark, data_dir),
        solve_least_squares(features, labels),
    )
    features[:, 0] -= FEATURE_OFFSET
    min_mae = brute_force.estimate_min_mae(features[:NUM_ROWS], labels[:NUM_ROWS])
    assert design.converged_mae_fit(spark, data_dir).first().mae <= 1.01 * min_mae


@parametrize_copies
def test_ridge_fits_match_reference(spark, tmp_path, copies):
    features, labels = make_ill_conditioned_problem(design.WIDTH, copies, paired=True)
    data_dir = write_fit_inputs(tmp_path, features, labels)
    expected = brute_force.ridge(features, labels, 1)
    assert_weights(design.exact_ridge(spark, data_dir), expected)
    assert_weights(design.fit_requests_job(spark, data_dir), expected)

    def compute_holdout_mse(alpha):
        weights = brute_force.ridge(features[~is_test], labels[~is_test], alpha)
        return alpha, np.mean((features @ weights - labels)[is_test] ** 2)

    is_test = np.array(
        [brute_force.is_in_test_split(key) for key in range(len(labels))]
    )
    sweep_df = design.ridge_holdout_sweep(spark, data_dir).filter("split = 'test'")
    assert_rows_equal(
        sweep_df.select("alph", "mse"),
        map(compute_holdout_mse, design.RIDGE_STRENGTHS),
        1e-7,
    )


@parametrize_copies
def test_listing_price_regression_matches_reference(spark, tmp_path, copies):
    rng = np.random.default_rng(0)
    fields = np.tile(rng.integers(10, size=(NUM_ROWS, 5)), (copies, 1))
    price = fields @ [1, 2, 3, 20, 1]
    features = np.column_stack(
        [fields[:, :3], fields[:, 3] + 10**6, np.ones(len(price), int)]
    )
    csv_lines = (
        "," * 9 + ",".join(map(str, [y, *x[:4]])) for x, y in zip(features, price)
    )
    records = [(i, 1, None, line) for i, line in enumerate(csv_lines)]
    data_dir = write_tables(tmp_path, {"listing_records": records})
    weights_df = prices.listing_price_regression(spark, data_dir)
    assert [row.weight for row in weights_df.collect()] == pytest.approx(
        solve_least_squares(features, price)
    )


def test_qr_retains_timestamp_feature_and_splits_weight_across_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(arrow_tasks, "MAX_FAN_IN", 2)
    features_expr = (
        "array(1.7e9 + id % 61, 1D, 0.3D * (id % 7), 0.3D * (id % 7)) AS features"
    )
    label_expr = "2D * (id % 61) + 3 * (id % 7) AS label"
    df = spark.range(0, 1_000_000, 1, 5).selectExpr(features_expr, label_expr)
    factor = compute_qr_factor(df, 4)
    assert factor.n == 1_000_000
    slope, intercept, weight, duplicate_weight = factor.solve()
    assert [slope, intercept, weight + duplicate_weight] == pytest.approx(
        [2, -3.4e9, 10], rel=1e-5
    )
    # With an intercept in the billions, minimising the norm determines the split to only a few digits.
    assert weight == pytest.approx(duplicate_weight, abs=0.1)
