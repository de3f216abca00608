"""Shared constants and helpers for the regression queries."""

from pyspark.sql import DataFrame

from tallyfit.ml.linear_model import WEIGHTS_SCHEMA, LinearModel
from tallyfit.ml.linear_regressor import LinearRegressor
from tallyfit.operators.training_rows import NoTrainingRowsError
from tallyfit.sources.tables import create_local_dataframe

# Number of features in a packed point; the label follows them in the same array.
POINT_WIDTH = 3
# Parameters of the deployed model for packed points.
POINT_COEFFICIENTS = (0.3, 1.2, -0.5)
POINT_INTERCEPT = 0.95


def build_deployed_point_model() -> LinearModel:
    """Build the deployed model; it predicts null unless a point's first three elements are finite."""
    return LinearModel.from_weights(
        POINT_COEFFICIENTS, POINT_INTERCEPT, handleInvalid="skip"
    )


def fit_weights_table(regressor: LinearRegressor, df: DataFrame) -> DataFrame:
    """Fit the regressor and return ``pos, weight, n``; empty if there are no valid training rows."""
    try:
        return regressor.fit(df).weights_table(df.sparkSession)
    except NoTrainingRowsError:
        return create_local_dataframe(df.sparkSession, WEIGHTS_SCHEMA)
