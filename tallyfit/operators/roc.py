"""Grouped ROC curves and AUC, for any number of groups of any size.

Input rows have ``score`` and ``truth`` columns. A row is valid if its score is finite and its truth
is 0 or 1. AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
counting as half, and is null if either class is missing. The pairs are never materialized.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pandas_udf

from tallyfit.functions.numbers import is_finite
from tallyfit.functions.vectors import double_array_sql
from tallyfit.operators.ordering import (
    SLICE,
    compute_range_boundaries,
    with_running_totals,
    with_slice,
)

# A KLL sketch is exact up to this many scores. Beyond that, its rank error is about 0.1%.
SKETCH_SIZE = 2048

_CLASSES = {"positive": 1, "negative": 0}
_SKETCH_COLUMNS = [f"{name}_sketch" for name in _CLASSES]


def filter_valid_scores(rows: DataFrame) -> DataFrame:
    """Return the valid rows, normalizing a score of -0.0 to 0.0 so that the two tie."""
    valid_df = rows.where(is_finite("score")).where("truth IN (0, 1)")
    return valid_df.withColumn("score", expr("score + 0D"))


def _build_class_count_aggregates() -> list[Column]:
    return [
        expr(f"count_if(truth = {label}) AS {name}s")
        for name, label in _CLASSES.items()
    ]


def _count_classes_by_score(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per key and score, sliced by descending score."""
    valid_df = filter_valid_scores(rows)
    position = expr("-score")
    counts_df = valid_df.groupBy(*keys, "score").agg(*_build_class_count_aggregates())
    # Counting the unfiltered rows is cheap because it reads no columns.
    return with_slice(
        counts_df,
        position,
        compute_range_boundaries(valid_df, position, max_rows=rows.count()),
    )


def compute_exact_auc(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` for each key with a valid row.

    Equal scores are pre-aggregated before the shuffle. Pairs are then counted within each slice of
    the score range, and finally across slices, so no task sorts a whole group.
    """

    def aggregate_pair_counts(
        partial_df: DataFrame, group_cols: Sequence[str], order_col: Column | str
    ) -> DataFrame:
        score_desc_window = Window.partitionBy(*group_cols).orderBy(order_col)
        higher_scores_window = score_desc_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            partial_df.withColumn(
                "higher", F.sum("positives").over(higher_scores_window)
            )
            .groupBy(*group_cols)
            .agg(
                expr("sum(positives) AS positives"),
                expr("sum(negatives) AS negatives"),
                expr("sum(wins + double(negatives) * coalesce(higher, 0)) AS wins"),
            )
        )

    score_counts_df = _count_classes_by_score(rows, keys).withColumn(
        "wins", expr("0.5D * positives * negatives")
    )
    slice_counts_df = aggregate_pair_counts(
        score_counts_df, [*keys, SLICE], desc("score")
    )
    auc_expr = "try_divide(wins, double(positives) * negatives) AS auc"
    return aggregate_pair_counts(slice_counts_df, keys, SLICE).selectExpr(
        *keys, "positives", "negatives", auc_expr
    )


def compute_roc_points(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per key and distinct score, numbered from the highest score down.

    Each point treats scores at or above its ``threshold`` as positive predictions.
    """
    measures = {"point_no": expr("1L"), "tp": col("positives"), "fp": col("negatives")}
    return with_running_totals(
        _count_classes_by_score(rows, keys), keys, desc("score"), measures
    ).selectExpr(
        *keys,
        "point_no",
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
    )


def sketch_scores(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return exact class counts and a fixed-size, mergeable score sketch per class, by key."""
    sketch_aggs = (
        expr(
            f"kll_sketch_agg_double(if(truth = {label}, score, null), {SKETCH_SIZE}) AS {name}"
        )
        for name, label in zip(_SKETCH_COLUMNS, _CLASSES.values())
    )
    return (
        filter_valid_scores(rows)
        .groupBy(*keys)
        .agg(*_build_class_count_aggregates(), *sketch_aggs)
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge rows of :func:`sketch_scores` per key, as if they had been sketched together."""
    return sketches_df.groupBy(*keys).agg(
        *(expr(f"sum({name}s) AS {name}s") for name in _CLASSES),
        *(
            expr(f"kll_merge_agg_double({name}, {SKETCH_SIZE}) AS {name}")
            for name in _SKETCH_COLUMNS
        ),
    )


def with_sketched_auc(sketches_df: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Add an ``auc`` estimated from the sketches, with a binning error of at most ``2 / num_bins``.

    Each class uses equal-frequency bins, so resolution is highest where the scores are dense.
    Equal-width bins would put a narrow score distribution into a single bin.
    """

    @pandas_udf("double")
    def auc_udf(positives: pd.Series, negatives: pd.Series) -> pd.Series:
        return pd.Series(
            map(_compute_auc_from_sorted, positives, negatives), dtype=float
        )

    probabilities_sql = double_array_sql(
        (np.arange(num_bins // 2) + 0.5) / (num_bins // 2)
    )
    quantiles = (
        expr(
            f"if({name}s > 0, kll_sketch_get_quantile_double({name}_sketch, {probabilities_sql}), null)"
        )
        for name in _CLASSES
    )
    return sketches_df.withColumn("auc", auc_udf(*quantiles))


def _compute_auc_from_sorted(
    positives: np.ndarray | None, negatives: np.ndarray | None
) -> float | None:
    if positives is None or negatives is None:
        return None
    num_below = np.searchsorted(negatives, positives, side="left")
    num_below_or_tied = np.searchsorted(negatives, positives, side="right")
    return (num_below + num_below_or_tied).mean() / (2 * len(negatives))
