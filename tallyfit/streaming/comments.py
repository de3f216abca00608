"""Streaming jobs for the comment feed. Redelivered comments are deduplicated by ID."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.operators.caching import cached
from tallyfit.operators.label_scoring import score_labels
from tallyfit.operators.text import ID, TEXT, document_frequencies, tokenize
from tallyfit.streaming.runtime import (
    create_checkpointed_writer,
    deduplicate_stream,
    upsert_aggregates,
    get_output_path,
    consume_batch,
)

FLAGS_SCHEMA = "id string, label_name string, margin double, probability double"


def _deduplicate_and_tokenize(feed: DataFrame) -> DataFrame:
    return tokenize(deduplicate_stream(feed.select(ID, TEXT), ID))


def flag_comments(feed: DataFrame, folder: str, models: DataFrame) -> DataStreamWriter:
    """Append a flag for each (comment, label model) pair with a positive margin, exactly once.

    Each micro-batch overwrites its own output partition, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as comments_df:
            consume_batch(comments_df)
            flags_df = (
                score_labels(comments_df, models, ID)
                .filter("prediction = 1")
                .drop("prediction")
            )
            flags_df.write.parquet(
                f"{get_output_path(folder)}/batch_id={batch_id}", mode="overwrite"
            )

    return create_checkpointed_writer(
        _deduplicate_and_tokenize(feed), folder
    ).foreachBatch(write_batch)


def read_stored_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Read all flags written by :func:`flag_comments`."""
    return (
        spark.read.schema(FLAGS_SCHEMA)
        .parquet(get_output_path(folder))
        .drop("batch_id")
    )


def track_document_frequencies(
    feed: DataFrame, folder: str, width: int
) -> DataStreamWriter:
    """Maintain a document frequency table for all ``width`` hash buckets, including empty ones."""

    def merge(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        zero_counts_df = stored_df.sparkSession.range(width).selectExpr(
            "int(id) AS bucket", "0L AS doc_freq"
        )
        frequencies_df = updates_df.union(stored_df).union(zero_counts_df)
        return frequencies_df.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))

    compute_frequencies = functools.partial(document_frequencies, width=width)
    return upsert_aggregates(
        _deduplicate_and_tokenize(feed), folder, compute_frequencies, merge
    )
