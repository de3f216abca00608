"""Multi-label document classification with one independent logistic regression per label."""

import functools

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasParallelism
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyfit.functions.columns import quoted
from tallyfit.ml.persistence import SavedAsParams, param
from tallyfit.operators.labels import to_binary_label
from tallyfit.session import run_concurrently


class MultiLabelLogistic(
    Estimator, SavedAsParams, HasFeaturesCol, HasMaxIter, HasParallelism
):
    """Fits an unpenalised logistic regression with intercept on the labelled rows of each label.

    The result is a ``PipelineModel`` with one stage per label, which adds ``<label>_raw``,
    ``<label>_probability`` and ``<label>_prediction``. Labels are fitted concurrently because a
    single fit leaves the cluster idle between iterations. Cache the features before fitting.
    """

    labelCols = param(
        "labelCols", "columns of 0/1 ratings", TypeConverters.toListString
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(maxIter=50, parallelism=8)
        self.setParams(**kwargs)

    def _fit_label(self, dataset: DataFrame, label: str) -> LogisticRegressionModel:
        train_df = dataset.select(
            self.getFeaturesCol(), to_binary_label(label).alias("_rating")
        )
        return LogisticRegression(
            featuresCol=self.getFeaturesCol(),
            labelCol="_rating",
            maxIter=self.getMaxIter(),
            rawPredictionCol=f"{label}_raw",
            probabilityCol=f"{label}_probability",
            predictionCol=f"{label}_prediction",
        ).fit(train_df.filter("_rating IS NOT NULL"))

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        labels = self.getOrDefault("labelCols")
        fit_tasks = [
            functools.partial(self._fit_label, dataset, label) for label in labels
        ]
        return PipelineModel(
            run_concurrently(dataset.sparkSession, fit_tasks, self.getParallelism())
        )


def label_margin(label: str) -> Column:
    """Return a label's log-odds as a column, for rows transformed by the fitted models."""
    return vector_to_array(col(quoted(f"{label}_raw")))[1]
