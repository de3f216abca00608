"""Linear model pipeline stage, with fitted or user-supplied weights."""

import math
import re
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFitIntercept,
    HasInputCol,
    HasMaxIter,
    HasOutputCol,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.columns import quoted
from tallyfit.functions.vectors import dot_sql, double_literal_sql, valid_vector_sql
from tallyfit.ml.persistence import SavedAsParams, param
from tallyfit.operators.descent import StepRecord
from tallyfit.operators.training_rows import (
    as_double_array,
    with_validation_errors,
    handle_invalid_rows,
)
from tallyfit.sources.tables import create_local_dataframe

HISTORY_SCHEMA = "iteration int, batch_no int, batch_rows bigint, loss double, penalty double, objective double"
WEIGHTS_SCHEMA = "pos int, weight double, n bigint"

_TEXT = TypeConverters.toString
_WHOLE = TypeConverters.toInt
_NUMBER = TypeConverters.toFloat
_NUMBERS = TypeConverters.toListFloat


class LinearParams(
    SavedAsParams,
    HasInputCol,
    HasOutputCol,
    HasFitIntercept,
    HasMaxIter,
    HasSeed,
    HasStepSize,
    HasTol,
):
    """Params shared by the linear estimator and its fitted model."""

    labelCol = param(
        "labelCol", "target column; None if it is each vector's last element", _TEXT
    )
    orderCol = param(
        "orderCol", "unique integer column that orders rows into batches", _TEXT
    )
    numFeatures = param("numFeatures", "features per row; None to infer it", _WHOLE)
    handleInvalid = param(
        "handleInvalid",
        "'error', or 'skip' to fit without bad rows and score them null",
        _TEXT,
    )
    loss = param("loss", "'MSE' or 'MAE'", _TEXT)
    penalty = param(
        "penalty", "'none', 'l1' or 'l2'; never applied to the intercept", _TEXT
    )
    penaltyWeight = param(
        "penaltyWeight", "penalty's weight beside the mean loss", _NUMBER
    )
    ridgeAlpha = param(
        "ridgeAlpha", "exact solver's l2 weight beside the summed loss", _NUMBER
    )
    solver = param(
        "solver", "'exact', 'batch', 'minibatch', or 'newton' for plain MAE", _TEXT
    )
    batchSize = param(
        "batchSize", "rows per mini-batch; None for enough to visit all rows", _WHOLE
    )
    maxBatches = param(
        "maxBatches", "mini-batches per pass, at most; they grow to suit", _WHOLE
    )
    init = param("init", "start weights: 'zeros', 'uniform' or 'normal'", _TEXT)
    initialWeights = param(
        "initialWeights", "start weights, intercept last; beats init", _NUMBERS
    )
    firstStep = param(
        "firstStep", "steps already taken by the fit that this one resumes", _WHOLE
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            inputCol="features",
            outputCol="prediction",
            labelCol=None,
            orderCol=None,
            numFeatures=None,
            handleInvalid="error",
            fitIntercept=True,
            loss="MSE",
            penalty="none",
            penaltyWeight=1.0,
            ridgeAlpha=1.0,
            solver="batch",
            stepSize=0.01,
            maxIter=200,
            tol=1e-4,
            batchSize=None,
            maxBatches=None,
            init="normal",
            initialWeights=None,
            seed=42,
            firstStep=0,
        )

    def setInputCol(self, name: str):
        """Set the input column, which must contain vectors or numeric arrays."""
        return self._set(inputCol=name)

    def setOutputCol(self, name: str):
        """Set the prediction column. Using the input column's name overwrites that column."""
        return self._set(outputCol=name)

    @property
    def is_packed(self) -> bool:
        """Whether the label is stored as the last element of the feature vector."""
        return self.getOrDefault("labelCol") is None

    @property
    def skips_invalid(self) -> bool:
        """Whether invalid rows are skipped instead of raising an error."""
        return self.getOrDefault("handleInvalid") == "skip"


class LinearModel(Model, LinearParams):
    """Predicts ``dot(features, coefficients) + intercept`` using a native SQL expression.

    A model for packed vectors reads only the leading feature elements, so it can score vectors with
    or without a trailing label. If ``labelCol`` is set, vectors must match the model's exact width.
    """

    weights = param(
        "weights", "the coefficients, then the intercept if there is one", _NUMBERS
    )
    solverUsed = param("solverUsed", "the solver that found the weights", _TEXT)
    stepsDone = param("stepsDone", "descent steps behind the weights", _WHOLE)
    trainingRows = param("trainingRows", "usable rows in the training table", _WHOLE)
    visitedRows = param(
        "visitedRows", "usable rows that the weights were learned from", _WHOLE
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(solverUsed=None, stepsDone=0, trainingRows=0, visitedRows=0)
        self.setParams(**kwargs)
        self.history: Sequence[StepRecord] = ()

    @classmethod
    def from_weights(
        cls, coefficients: Sequence[float], intercept: float | None = None, **kwargs
    ) -> "LinearModel":
        """Create a model from known weights, without training."""
        weights = [*coefficients] if intercept is None else [*coefficients, intercept]
        if not all(weight is not None and math.isfinite(weight) for weight in weights):
            raise ValueError("every weight must be a finite number")
        return cls(weights=weights, fitIntercept=intercept is not None, **kwargs)

    def getWeights(self) -> list[float]:
        """Return the coefficients, followed by the intercept if there is one."""
        return self.getOrDefault("weights")

    @property
    def coefficients(self) -> list[float]:
        """The feature weights, excluding the intercept."""
        return self.getWeights()[:-1] if self.getFitIntercept() else self.getWeights()

    @property
    def intercept(self) -> float:
        """The intercept, or 0.0 if the model has none."""
        return self.getWeights()[-1] if self.getFitIntercept() else 0.0

    def weights_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight (intercept last), with the training row count as ``n``."""
        num_rows = self.getOrDefault("trainingRows")
        rows = [(pos, weight, num_rows) for pos, weight in enumerate(self.getWeights())]
        return create_local_dataframe(spark, WEIGHTS_SCHEMA, rows)

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per gradient descent step, with metrics from before the weight update.

        The history is not persisted when the model is saved.
        """
        return create_local_dataframe(spark, HISTORY_SCHEMA, self.history)

    def errors(
        self, dataset: DataFrame, keys: Sequence[str] = (), label_col: str | None = None
    ) -> DataFrame:
        """Compute the row count ``n``, ``mse`` and ``mae``, grouped by ``keys``, in a single pass.

        Labels are read from ``label_col``, defaulting to the label source used in training. Rows
        that are invalid for training are dropped if ``handleInvalid`` is "skip", and raise an error
        otherwise.
        """
        num_features = len(self.coefficients)
        label_col = label_col or self.getOrDefault("labelCol")
        validated_df = with_validation_errors(
            dataset, self.getInputCol(), num_features, label_col
        )
        label_sql = "_label" if label_col else f"_vector[{num_features}]"
        residual = expr(f"{self._value_sql('_vector')} - {label_sql}")
        return (
            handle_invalid_rows(validated_df, skip=self.skips_invalid)
            .withColumn("_residual", residual)
            .groupBy(*map(quoted, keys))
            .agg(
                expr("count(*) AS n"),
                expr("avg(_residual * _residual) AS mse"),
                expr("avg(abs(_residual)) AS mae"),
            )
        )

    def mse(self, dataset: DataFrame, label_col: str | None = None) -> float | None:
        """Return the mean squared error on a labelled dataset, or None if it has no valid rows."""
        return self.errors(dataset, label_col=label_col).first().mse

    def mae(self, dataset: DataFrame, label_col: str | None = None) -> float | None:
        """Return the mean absolute error on a labelled dataset, or None if it has no valid rows."""
        return self.errors(dataset, label_col=label_col).first().mae

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the model as the temporary SQL function ``name(array<double>)``.

        Replaces any existing temporary function with that name. The optimiser inlines SQL
        functions, so calls do not run any Python.
        """
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain SQL identifier")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(vector ARRAY<DOUBLE>)"
            f" RETURNS DOUBLE RETURN {self._prediction_sql('vector')}"
        )

    def _value_sql(self, vector: str) -> str:
        dot_product = dot_sql(vector, self.coefficients)
        return (
            f"{dot_product} + {double_literal_sql(self.intercept)}"
            if self.getFitIntercept()
            else dot_product
        )

    def _prediction_sql(self, vector: str) -> str:
        num_features = len(self.coefficients)
        prediction = self._value_sql(vector)
        features = f"slice({vector}, 1, {num_features})" if self.is_packed else vector
        on_invalid = {
            "skip": "NULL",
            "error": f"raise_error('cannot score a vector without {num_features} finite features')",
        }[self.getOrDefault("handleInvalid")]
        return f"if({valid_vector_sql(features, num_features)}, {prediction}, {on_invalid})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.withColumn("_vector", as_double_array(dataset, self.getInputCol()))
            .withColumn(self.getOutputCol(), expr(self._prediction_sql("_vector")))
            .drop("_vector")
        )
