"""Process a table of regression fit requests against a shared training table."""

import itertools

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit

from tallyfit.ml.linear_regressor import (
    DivergenceError,
    LinearRegressor,
    fit_regressors,
)
from tallyfit.operators.losses import LOSSES, PENALTIES
from tallyfit.operators.paging import apply_by_page
from tallyfit.operators.training_rows import NoTrainingRowsError
from tallyfit.sources.tables import create_local_dataframe, write_tables

# Default values for null request options.
REQUEST_DEFAULTS = {
    "loss": "MSE",
    "reg": "none",
    "exec_sol": False,
    "lr": 0.001,
    "alph": 1.0,
    "max_iter": 300,
    "batch_count": 34,
}
CATEGORICAL_OPTIONS = {"loss": tuple(LOSSES), "reg": tuple(PENALTIES)}
NUMERIC_OPTIONS = ("lr", "alph", "max_iter", "batch_count")

_FIT_RESULT_SCHEMA = (
    "request_id bigint, pos int, solver string, weight double, failure string"
)


def _rejection_reason() -> Column:
    """Return a request's validation errors, or null. Categorical values must match exactly."""
    categorical_checks = (
        f"if({name} IN {choices}, null, 'unknown {name} \"' || {name} || '\"')"
        for name, choices in CATEGORICAL_OPTIONS.items()
    )
    range_checks = (
        f"if({name} > 0 AND {name} < double('Infinity'), null, '{name} is not a positive number')"
        for name in NUMERIC_OPTIONS
    )
    checks_sql = ", ".join(itertools.chain(categorical_checks, range_checks))
    return expr(f"nullif(concat_ws('; ', {checks_sql}), '')")


def _build_regressor(request: Row, template: LinearRegressor) -> LinearRegressor:
    return template.copy().setParams(
        loss=request.loss,
        penalty=request.reg,
        solver="exact" if request.exec_sol else "minibatch",
        stepSize=request.lr,
        ridgeAlpha=request.alph,
        maxIter=request.max_iter,
        batchSize=1,
        maxBatches=request.batch_count,
    )


def process_fit_requests(
    train_df: DataFrame,
    requests_df: DataFrame,
    template: LinearRegressor,
    output_dir: str,
) -> DataFrame:
    """Fit every valid request and return the written ``request_id, pos, solver, weight`` table.

    ``template`` supplies the params that requests do not set, such as columns and initial weights.
    Requests share passes over the data. Each model is saved under ``models`` with its options and
    solver. Failures are isolated: an invalid request is recorded in ``failures`` with its reason
    and produces one ``rejected`` row; a diverged fit is also recorded there and is not saved.
    """
    spark = train_df.sparkSession
    defaulted_cols = {
        name: coalesce(name, lit(value)) for name, value in REQUEST_DEFAULTS.items()
    }
    validated_df = requests_df.withColumns(defaulted_cols).withColumn(
        "reason", _rejection_reason()
    )

    def fit_page(page: list[Row]) -> DataFrame:
        regressors = [_build_regressor(request, template) for request in page]
        try:
            fit_results = fit_regressors(train_df, regressors) if page else []
        except NoTrainingRowsError:
            fit_results = []
        weight_rows = []
        for request, regressor, result in zip(page, regressors, fit_results):
            solver = "exact" if regressor.effective_solver == "exact" else "descent"
            if isinstance(result, DivergenceError):
                weights, failure = result.weights, str(result)
            else:
                weights, failure = result.getWeights(), None
                result.write().overwrite().save(
                    f"{output_dir}/models/{request.request_id}"
                )
            weight_rows += [
                (request.request_id, i, solver, w, failure)
                for i, w in enumerate(weights)
            ]
        return create_local_dataframe(spark, _FIT_RESULT_SCHEMA, weight_rows)

    rejected_df = validated_df.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "-1 AS pos",
        "'rejected' AS solver",
        "double(null)",
        "reason AS failure",
    )
    results_df = apply_by_page(validated_df.filter("reason IS NULL"), fit_page).union(
        rejected_df
    )
    failures_df = results_df.filter("failure IS NOT NULL AND pos <= 0")
    output_tables = write_tables(
        output_dir,
        weights=results_df.drop("failure").hint("rebalance"),
        failures=failures_df.selectExpr("request_id", "failure AS reason").hint(
            "rebalance"
        ),
    )
    return output_tables["weights"]
