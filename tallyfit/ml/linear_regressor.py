"""Linear regression as a pipeline stage: squared or absolute loss, with an L1 or L2 penalty."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyfit.functions.columns import quoted
from tallyfit.ml.linear_model import LinearModel, LinearParams
from tallyfit.operators.batches import BatchConfig
from tallyfit.operators.descent import Descent, descend
from tallyfit.operators.least_deviations import fit_least_deviations
from tallyfit.operators.least_squares import compute_qr_factor
from tallyfit.operators.losses import LOSSES, PENALTIES
from tallyfit.operators.training_rows import (
    NoTrainingRowsError,
    get_column_type,
    unpack_label,
    infer_vector_width,
    with_bias,
    with_validation_errors,
    handle_invalid_rows,
)

PARAM_CHOICES = {
    "loss": LOSSES,
    "penalty": PENALTIES,
    "solver": ("exact", "batch", "minibatch", "newton"),
    "init": ("zeros", "uniform", "normal"),
    "handleInvalid": ("error", "skip"),
}
POSITIVE_PARAMS = ("stepSize", "batchSize", "maxBatches", "numFeatures")
NON_NEGATIVE_PARAMS = ("maxIter", "firstStep", "tol", "penaltyWeight", "ridgeAlpha")
# Params that determine the training data. They must match across regressors fitted together.
DATA_PARAMS = (
    "inputCol",
    "labelCol",
    "orderCol",
    "numFeatures",
    "handleInvalid",
    "fitIntercept",
)


class DivergenceError(ArithmeticError):
    """Gradient descent diverged, leaving at least one non-finite value in ``weights``."""

    def __init__(self, descent: Descent):
        super().__init__(
            f"a weight stopped being finite at step {descent.step};"
            " lower the step size or scale the features"
        )
        self.weights: list[float] = descent.weights.tolist()


class LinearRegressor(Estimator, LinearParams):
    """Fits a :class:`LinearModel`; see :class:`LinearParams` for the available params.

    By default it reads packed vectors ``[x1, ..., xd, y]``, fits an intercept, and runs at most 200
    full-batch steps of size 0.01. :meth:`mini_batch` provides defaults for an ordered design table.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self.setParams(**kwargs)
        self.validate()

    @classmethod
    def mini_batch(cls, **kwargs) -> "LinearRegressor":
        """Create a mini-batch regressor for a ``row_id, features, label`` table.

        Defaults to 300 steps of size 0.001 that together cover every row, with no intercept.
        """
        defaults = {
            "labelCol": "label",
            "orderCol": "row_id",
            "fitIntercept": False,
            "solver": "minibatch",
            "stepSize": 0.001,
            "maxIter": 300,
            "init": "uniform",
        }
        return cls(**{**defaults, **kwargs})

    def validate(self) -> None:
        """Raise ``ValueError`` if any param is invalid. Does not read any data."""
        for name, choices in PARAM_CHOICES.items():
            if (value := self.getOrDefault(name)) not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}; got {value!r}"
                )
        for name in POSITIVE_PARAMS:
            if (
                value := self.getOrDefault(name)
            ) is not None and not 0 < value < math.inf:
                raise ValueError(f"{name} must be positive and finite, got {value}")
        for name in NON_NEGATIVE_PARAMS:
            if not 0 <= (value := self.getOrDefault(name)) < math.inf:
                raise ValueError(f"{name} must be finite and not negative, got {value}")
        solver, loss, penalty = map(self.getOrDefault, ("solver", "loss", "penalty"))
        if solver == "newton" and (loss, penalty) != ("MAE", "none"):
            raise ValueError("solver 'newton' is for absolute loss without a penalty")

    @property
    def effective_solver(self) -> str:
        """The solver that will run.

        Absolute loss and L1 have no closed-form solution, so "exact" falls back to gradient descent
        for them.
        """
        solver = self.getOrDefault("solver")
        get_param = self.getOrDefault
        if solver == "exact" and (
            get_param("loss") == "MAE" or get_param("penalty") == "l1"
        ):
            return "minibatch" if get_param("orderCol") else "batch"
        return solver

    @property
    def descends(self) -> bool:
        """Whether the effective solver is full-batch or mini-batch gradient descent."""
        return self.effective_solver in ("batch", "minibatch")

    @property
    def batching(self) -> BatchConfig | None:
        """The mini-batch config, if any. Without ``batchSize``, the steps cover every row."""
        if self.effective_solver != "minibatch":
            return None
        batch_size = self.getOrDefault("batchSize")
        max_batches = self.getOrDefault("maxBatches")
        return (
            BatchConfig(batch_size, max_batches)
            if batch_size
            else BatchConfig(max_batches=max_batches or self.getMaxIter())
        )

    def feature_count(self, dataset: DataFrame) -> int:
        """Return ``numFeatures`` if set; otherwise infer it from the most common vector width."""
        if num_features := self.getOrDefault("numFeatures"):
            return num_features
        width = infer_vector_width(
            dataset, self.getInputCol(), are_alike=not self.skips_invalid
        )
        return width - self.is_packed

    def unusable_rows(self, dataset: DataFrame) -> DataFrame:
        """Return the rows that fail validation, unchanged except for an added ``reason`` column."""
        validated_df = self._judge(dataset, self.feature_count(dataset))
        invalid_df = validated_df.filter("_defect IS NOT NULL").withColumnRenamed(
            "_defect", "reason"
        )
        return invalid_df.drop("_vector", "_label")

    def _judge(self, dataset: DataFrame, num_features: int) -> DataFrame:
        return with_validation_errors(
            dataset, self.getInputCol(), num_features, self.getOrDefault("labelCol")
        )

    def training_rows(self, dataset: DataFrame, num_features: int) -> DataFrame:
        """Convert the dataset to the solver schema, appending a bias feature for the intercept."""
        columns = [
            "_vector AS features",
            *([] if self.is_packed else ["_label AS label"]),
        ]
        if order_col := self.getOrDefault("orderCol"):
            if not isinstance(get_column_type(dataset, order_col), IntegralType):
                raise TypeError(f"order column {order_col!r} must hold integers")
            columns.append(f"bigint({quoted(order_col)}) AS key")
        valid_df = handle_invalid_rows(
            self._judge(dataset, num_features), skip=self.skips_invalid
        )
        train_df = valid_df.selectExpr(*columns)
        train_df = unpack_label(train_df, num_features) if self.is_packed else train_df
        return with_bias(train_df) if self.getFitIntercept() else train_df

    def _penalised(self, width: int) -> np.ndarray:
        """Return the penalty mask: 1 for each coefficient and 0 for the intercept."""
        return np.append(np.ones(width - 1), 0.0 if self.getFitIntercept() else 1.0)

    def ridge(self, width: int) -> np.ndarray:
        """Return the per-weight ridge penalty strength for the exact solver."""
        strength = (
            self.getOrDefault("ridgeAlpha")
            if self.getOrDefault("penalty") == "l2"
            else 0.0
        )
        return strength * self._penalised(width)

    def _start_weights(self, width: int) -> np.ndarray:
        initial_weights = self.getOrDefault("initialWeights")
        if initial_weights is None:
            rng = np.random.default_rng(self.getSeed())
            initializers = {
                "zeros": np.zeros,
                "uniform": rng.random,
                "normal": rng.standard_normal,
            }
            return initializers[self.getOrDefault("init")](width)
        if len(initial_weights) != width or not np.isfinite(initial_weights).all():
            raise ValueError(f"initialWeights must be {width} finite numbers")
        return np.array(initial_weights)

    def descent(self, width: int) -> Descent:
        """Build the initial gradient descent state for ``width`` weights from these params."""
        get_param = self.getOrDefault
        if self.batching and not get_param("orderCol"):
            raise ValueError("mini-batches need an orderCol")
        return Descent(
            weights=self._start_weights(width),
            step_size=self.getStepSize(),
            max_steps=self.getMaxIter(),
            loss=get_param("loss"),
            penalty=get_param("penalty"),
            penalty_weights=get_param("penaltyWeight") * self._penalised(width),
            batching=self.batching,
            tolerance=0.0 if self.batching else self.getTol(),
            step=get_param("firstStep"),
        )

    def model(self, weights: np.ndarray, num_rows: int, steps: int = 0) -> LinearModel:
        """Create a model with the given weights and this regressor's params."""
        fitted_model = LinearModel(
            weights=weights.tolist(),
            solverUsed=self.effective_solver,
            stepsDone=steps,
            trainingRows=num_rows,
            visitedRows=(
                self.batching.rows_visited(num_rows, steps)
                if self.batching
                else num_rows
            ),
        )
        return self._copyValues(fitted_model)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        (result,) = fit_regressors(dataset, [self])
        if isinstance(result, DivergenceError):
            raise result
        return result


def fit_regressors(
    dataset: DataFrame, regressors: Sequence[LinearRegressor]
) -> list[LinearModel | DivergenceError]:
    """Fit several regressors on the same dataset, sharing passes over the data.

    If a fit diverges, its error is returned instead of raised, so the other fits are unaffected.
    """
    first = regressors[0]
    for regressor in regressors:
        regressor.validate()
        if any(
            regressor.getOrDefault(name) != first.getOrDefault(name)
            for name in DATA_PARAMS
        ):
            raise ValueError(f"regressors must agree on {', '.join(DATA_PARAMS)}")
    num_features = first.feature_count(dataset)
    train_df = first.training_rows(dataset, num_features)
    width = num_features + first.getFitIntercept()
    descents = {i: r.descent(width) for i, r in enumerate(regressors) if r.descends}

    results: dict[int, LinearModel | DivergenceError] = {}
    if exact_indices := [
        i for i, r in enumerate(regressors) if r.effective_solver == "exact"
    ]:
        qr_factor = compute_qr_factor(train_df, width)
        if qr_factor.n == 0:
            raise NoTrainingRowsError()
        for i in exact_indices:
            results[i] = regressors[i].model(
                qr_factor.solve(regressors[i].ridge(width)), qr_factor.n
            )
    if newton_indices := [
        i for i, r in enumerate(regressors) if r.effective_solver == "newton"
    ]:
        solution = fit_least_deviations(train_df, width)
        results.update(
            {
                i: regressors[i].model(solution.weights, solution.rows)
                for i in newton_indices
            }
        )
    if descents:
        num_rows = descend(train_df, list(descents.values()))
        for i, descent in descents.items():
            if descent.diverged:
                results[i] = DivergenceError(descent)
            else:
                results[i] = regressors[i].model(
                    descent.weights, num_rows, descent.step
                )
                results[i].history = descent.history
    return [results[i] for i in range(len(regressors))]
