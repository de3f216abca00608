"""Queries on the score log: how well each external scorer ranks comments for each label.

A row is valid if its score is finite and its ground truth is 0 or 1. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.roc import (
    compute_exact_auc,
    compute_roc_points,
    sketch_scores,
    with_sketched_auc,
)
from tallyfit.sources.tables import read_table

SCORE_KEYS = ("scorer", "label_name")


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per scorer and label. Ties count half; null if a class is missing."""
    return compute_exact_auc(read_table(spark, data_dir, "score_log"), SCORE_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points of each ROC curve by descending score, for threshold selection."""
    return compute_roc_points(read_table(spark, data_dir, "score_log"), SCORE_KEYS)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC from 1,000 equal-frequency bins in one scan, shuffling only sketches."""
    sketches = sketch_scores(read_table(spark, data_dir, "score_log"), SCORE_KEYS)
    return with_sketched_auc(sketches).select(
        *SCORE_KEYS, "positives", "negatives", "auc"
    )
