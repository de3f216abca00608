"""Streaming job that monitors external scorers as ground-truth labels for their scores arrive."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.operators.roc import (
    merge_sketches,
    sketch_scores,
    filter_valid_scores,
    with_sketched_auc,
)
from tallyfit.streaming.runtime import deduplicate_stream, upsert_aggregates

DAILY_KEYS = ("scorer", "label_name", "scored_day")


def track_daily_auc(scores: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain a table of ROC AUC per scorer, label and day, deduplicating redelivered scores.

    Each day is stored as a fixed-size sketch per class, so late scores can update the AUC without
    retaining that day's raw scores.
    """
    valid_df = (
        filter_valid_scores(scores.filter("scored_at IS NOT NULL"))
        .withColumn("scored_day", to_date("scored_at"))
        .select("score_id", *DAILY_KEYS, "score", "truth")
    )

    def merge(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sketches_df = updates_df.unionByName(stored_df.drop("auc"))
        return with_sketched_auc(merge_sketches(sketches_df, DAILY_KEYS))

    build_sketches = functools.partial(sketch_scores, keys=DAILY_KEYS)
    deduplicated_df = deduplicate_stream(valid_df, "score_id")
    return upsert_aggregates(
        deduplicated_df, folder, build_sketches, merge, col("scored_day")
    )
