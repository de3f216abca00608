"""Jobs that fit a single linear model and score a table with it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfit.ml.linear_model import HISTORY_SCHEMA, WEIGHTS_SCHEMA, LinearModel
from tallyfit.ml.linear_regressor import LinearRegressor
from tallyfit.operators.training_rows import NoTrainingRowsError
from tallyfit.sources.tables import create_local_dataframe, write_tables
from tallyfit.sources.versions import VersionedFolder


def _copy_with_skip_invalid(
    regressor: LinearRegressor, df: DataFrame
) -> LinearRegressor:
    """Return a copy that skips invalid rows, pinning ``numFeatures`` so fit and quarantine agree."""
    regressor.validate()
    regressor_copy = regressor.copy().setParams(handleInvalid="skip")
    return regressor_copy.setParams(numFeatures=regressor_copy.feature_count(df))


def _with_null_predictions(df: DataFrame, regressor: LinearRegressor) -> DataFrame:
    return df.withColumn(regressor.getOutputCol(), lit(None).cast("double"))


def fit_and_predict(
    df: DataFrame, key_col: str, regressor: LinearRegressor, output_dir: str
) -> DataFrame:
    """Fit on the valid rows and return the saved ``key_col`` and prediction of every row.

    Writes ``predictions``, ``weights``, the training ``history``, the loadable ``model`` and a
    ``quarantine`` table of invalid rows with rejection reasons, overwriting any previous run.
    Rows with invalid features get a null prediction. If there are no valid training rows, all
    predictions are null and no model is saved.
    """
    spark = df.sparkSession
    regressor = _copy_with_skip_invalid(regressor, df)
    try:
        model = regressor.fit(df)
    except NoTrainingRowsError:
        scored_df = _with_null_predictions(df, regressor)
        weights_df, history_df = create_local_dataframe(
            spark, WEIGHTS_SCHEMA
        ), create_local_dataframe(spark, HISTORY_SCHEMA)
    else:
        model.write().overwrite().save(f"{output_dir}/model")
        scored_df = model.transform(df)
        weights_df, history_df = model.weights_table(spark), model.history_table(spark)
    output_tables = write_tables(
        output_dir,
        predictions=scored_df.select(key_col, regressor.getOutputCol()),
        quarantine=regressor.unusable_rows(df),
        weights=weights_df.hint("rebalance"),
        history=history_df.hint("rebalance"),
    )
    return output_tables["predictions"]


def fit_save_and_score(
    df: DataFrame, key_col: str, regressor: LinearRegressor, output_dir: str
) -> DataFrame:
    """Fit and save a pipeline, then score every row with the reloaded copy to verify the save.

    Writes the unfitted ``regressor`` (for reproducing the fit), the fitted ``pipeline``, the
    ``predictions`` and a ``quarantine`` table of invalid rows, overwriting any previous run.
    """
    _copy_with_skip_invalid(regressor, df).write().overwrite().save(
        f"{output_dir}/regressor"
    )
    regressor = LinearRegressor.load(f"{output_dir}/regressor")
    try:
        pipeline_model = Pipeline(stages=[regressor]).fit(df)
    except NoTrainingRowsError:
        scored_df = _with_null_predictions(df, regressor)
    else:
        pipeline_model.write().overwrite().save(f"{output_dir}/pipeline")
        scored_df = PipelineModel.load(f"{output_dir}/pipeline").transform(df)
    output_tables = write_tables(
        output_dir,
        predictions=scored_df.select(key_col, regressor.getOutputCol()),
        quarantine=regressor.unusable_rows(df),
    )
    return output_tables["predictions"]


def start_resumable_fit(
    df: DataFrame,
    regressor: LinearRegressor,
    checkpoint_dir: str,
    save_every: int,
    stop_after: int | None = None,
) -> LinearModel:
    """Run gradient descent like ``regressor.fit``, checkpointing every ``save_every`` steps.

    A checkpoint is a saved regressor with its params, current weights and step number. If the job
    reaches ``stop_after`` or fails, :func:`resume_fit` continues from the latest checkpoint.
    """
    if save_every < 1:
        raise ValueError(f"save_every must be positive, got {save_every}")
    if not regressor.descends:
        raise ValueError("only descent can be resumed")
    if batching := regressor.batching:
        # Pin the batching so it is not recomputed from each checkpoint interval's own maxIter.
        batch_params = {
            "batchSize": batching.size,
            "maxBatches": batching.max_batches or None,
        }
        regressor = regressor.copy().setParams(**batch_params)
    VersionedFolder(df.sparkSession, checkpoint_dir).publish(
        regressor.save, save_every=save_every
    )
    return resume_fit(df, checkpoint_dir, stop_after)


def resume_fit(
    df: DataFrame, checkpoint_dir: str, stop_after: int | None = None
) -> LinearModel:
    """Resume training from the latest complete checkpoint, starting with the next batch."""
    checkpoints = VersionedFolder(df.sparkSession, checkpoint_dir)
    checkpoint = checkpoints.latest()
    if checkpoint is None:
        raise FileNotFoundError(
            f"{checkpoint_dir} holds no complete state to resume from"
        )
    regressor = LinearRegressor.load(checkpoint.path)
    save_every = checkpoint.notes["save_every"]
    last_step = (
        regressor.getMaxIter()
        if stop_after is None
        else min(stop_after, regressor.getMaxIter())
    )
    while True:
        interval_end = min(last_step, regressor.getOrDefault("firstStep") + save_every)
        model = regressor.copy().setParams(maxIter=interval_end).fit(df)
        steps_done = model.getOrDefault("stepsDone")
        regressor.setParams(initialWeights=model.getWeights(), firstStep=steps_done)
        checkpoints.publish(regressor.save, save_every=save_every)
        converged = steps_done < interval_end
        if converged or steps_done >= last_step:
            return model
