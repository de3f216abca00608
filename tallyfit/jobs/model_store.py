"""Save and load linear models, using one subdirectory per model id."""

from pyspark.sql import DataFrame, Row

from tallyfit.ml.linear_model import LinearModel
from tallyfit.operators.paging import apply_by_page, pages
from tallyfit.sources.tables import SCHEMAS, create_local_dataframe


def build_design_model(row: Row) -> LinearModel:
    """Build a model from a ``loss, reg, weights`` row. It predicts null for invalid design rows."""
    return LinearModel.from_weights(
        row.weights,
        loss=row.loss,
        penalty=row.reg,
        labelCol="label",
        handleInvalid="skip",
    )


def save_models(
    models_df: DataFrame, model_dir: str, *, overwrite: bool = False
) -> None:
    """Save each ``model_id, loss, reg, weights`` row. Existing ids fail unless ``overwrite``."""
    for page in pages(models_df):
        for row in page:
            writer = build_design_model(row).write()
            (writer.overwrite() if overwrite else writer).save(
                f"{model_dir}/{row.model_id}"
            )


def load_models(model_ids_df: DataFrame, model_dir: str) -> DataFrame:
    """Load the saved model for each ``model_id`` as a ``model_id, loss, reg, weights`` row."""

    def load_model_row(model_id: int) -> tuple:
        model = LinearModel.load(f"{model_dir}/{model_id}")
        loss = model.getOrDefault("loss")
        penalty = model.getOrDefault("penalty")
        return model_id, loss, penalty, model.getWeights()

    def load_page(page: list[Row]) -> DataFrame:
        model_rows = [load_model_row(row.model_id) for row in page]
        return create_local_dataframe(
            model_ids_df.sparkSession, SCHEMAS["linear_models"], model_rows
        )

    return apply_by_page(model_ids_df.select("model_id"), load_page)
