"""Helpers for multi-label tables, where every column except the ID and text is a binary label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, expr, lit

from tallyfit.functions.columns import quoted
from tallyfit.operators.text import ID, TEXT


def get_label_columns(
    columns: Sequence[str], id_col: str = ID, text_col: str = TEXT
) -> list[str]:
    """Return the label column names in their original order."""
    return [name for name in columns if name not in (id_col, text_col)]


def to_binary_label(label_col: str) -> Column:
    """Cast a label to 0 or 1. Any other value means unrated or withheld and becomes null."""
    return expr(
        f"CASE try_cast({quoted(label_col)} AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END"
    )


def build_label_map(labels: Sequence[str]) -> Column:
    """Build a map column from each label name to its :func:`to_binary_label` value."""
    entries = [col for label in labels for col in (lit(label), to_binary_label(label))]
    return create_map(*entries).cast("map<string, int>")


def unpivot_labels(
    comments_df: DataFrame, labels: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per comment and label: ``keep_cols``, ``label_name``, binary ``label``."""
    return comments_df.select(
        *keep_cols, explode(build_label_map(labels)).alias("label_name", "label")
    )


def count_label_classes(
    comments_df: DataFrame, labels: Sequence[str], split: Column
) -> DataFrame:
    """Count ``positives``, ``negatives`` and ``unrated`` per ``split`` and ``label_name``."""
    return (
        unpivot_labels(
            comments_df.withColumn("_split", split),
            labels,
            F.col("_split").alias("split"),
        )
        .groupBy("split", "label_name")
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
            expr("count_if(label IS NULL) AS unrated"),
        )
    )
