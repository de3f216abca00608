"""Score documents with stored logistic regression models over hashed term counts.

A *label model* is a row of ``label_name``, ``intercept`` and ``coefficients``. There is one
coefficient per hash bucket, with any IDF weight already multiplied in.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyfit.functions.numbers import is_finite, sigmoid
from tallyfit.functions.vectors import all_finite_sql
from tallyfit.operators.arrow_tasks import to_list_array, map_batches, to_coo_triples
from tallyfit.operators.labels import get_label_columns, build_label_map
from tallyfit.operators.paging import apply_by_page
from tallyfit.operators.roc import compute_exact_auc
from tallyfit.operators.text import TEXT, tokenize, with_term_counts
from tallyfit.operators.vocabulary import group_hash_widths
from tallyfit.sources.tables import materialize

# Round margins to this many decimals so that ties do not depend on floating-point summation order.
MARGIN_DECIMALS = 6


def filter_valid_label_models(models_df: DataFrame) -> DataFrame:
    """Return the models with non-empty coefficients and no null or non-finite parameters."""
    has_valid_coefficients = (
        f"size(coefficients) > 0 AND {all_finite_sql('coefficients')}"
    )
    return models_df.filter(is_finite("intercept")).filter(has_valid_coefficients)


def score_labels(
    tokenized_df: DataFrame, models_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Score each document with each valid model.

    Returns ``keep_cols`` plus ``label_name, margin, probability, prediction``. Models are sent to
    the tasks one page at a time, so documents are not shuffled.
    """
    margins_field = StructField("margins", ArrayType(DoubleType()))
    schema = StructType(
        [*(tokenized_df.schema[name] for name in keep_cols), margins_field]
    )

    def score_page(page: list[Row]) -> DataFrame:
        width_groups = group_hash_widths(len(model.coefficients) for model in page)
        counts_col_by_width = {
            width: f"counts_{key}"
            for key, widths in width_groups.items()
            for width in widths
        }
        model_params = [
            (model.intercept, np.array(model.coefficients)) for model in page
        ]

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            triples_by_col = {
                name: to_coo_triples(batch[name])
                for name in set(counts_col_by_width.values())
            }
            margins = np.empty((batch.num_rows, len(model_params)))
            for i, (intercept, coefficients) in enumerate(model_params):
                row_idx, buckets, counts = triples_by_col[
                    counts_col_by_width[len(coefficients)]
                ]
                products = counts * coefficients[buckets % len(coefficients)]
                margins[:, i] = intercept + np.bincount(
                    row_idx, products, batch.num_rows
                )
            return batch.append_column("margins", to_list_array(margins)).select(
                schema.names
            )

        hashed_df = tokenized_df
        for width in width_groups:
            hashed_df = with_term_counts(hashed_df, width, f"counts_{width}")
        vector_cols = (
            unwrap_udt(name).alias(name) for name in set(counts_col_by_width.values())
        )
        label_names = lit([model.label_name for model in page]).cast("array<string>")
        exploded_margins = inline(arrays_zip(label_names, "margins")).alias(
            "label_name", "margin"
        )
        return map_batches(
            hashed_df.select(*keep_cols, *vector_cols), score_batch, schema
        ).select(*keep_cols, exploded_margins)

    valid_models_df = filter_valid_label_models(models_df).select(
        "label_name", "intercept", "coefficients"
    )
    return apply_by_page(valid_models_df, score_page).withColumns(
        {"probability": sigmoid(col("margin")), "prediction": expr("int(margin > 0)")}
    )


def evaluate_label_models(comments_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute ``tp, fp, fn, tn`` and ``auc`` for each valid model with a matching label column."""
    labels = get_label_columns(comments_df.columns)
    matched_models_df = filter_valid_label_models(models_df).filter(
        col("label_name").isin(labels)
    )
    labeled_df = tokenize(
        comments_df.select(TEXT, build_label_map(labels).alias("ratings"))
    )
    predictions_df = score_labels(labeled_df, matched_models_df, "ratings").selectExpr(
        "label_name",
        "ratings[label_name] AS truth",
        "prediction",
        f"round(margin, {MARGIN_DECIMALS}) AS score",
    )
    scores_df = materialize(predictions_df, "label-scores")
    confusion_cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    count_exprs = (
        expr(f"count_if(truth = {truth} AND prediction = {prediction}) AS {name}")
        for name, (truth, prediction) in confusion_cells.items()
    )
    # A single aggregation combines the counts with the AUC and keeps models that have no comments.
    return (
        scores_df.unionByName(
            compute_exact_auc(scores_df, ["label_name"]), allowMissingColumns=True
        )
        .unionByName(matched_models_df.select("label_name"), allowMissingColumns=True)
        .groupBy("label_name")
        .agg(*count_exprs, F.max("auc").alias("auc"))
    )
