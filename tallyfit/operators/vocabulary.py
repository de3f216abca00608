"""Vocabulary statistics for choosing a hash width or evaluating an embedding's coverage."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, unwrap_udt
from pyspark.sql.types import StructType

from tallyfit.functions.splits import TEST, TRAIN
from tallyfit.operators.dictionary import Dictionary, WordIndex
from tallyfit.operators.text import TOKENS, explode_tokens, with_term_counts
from tallyfit.sources.tables import create_local_dataframe, materialize

MAX_HASH_WIDTH = 2**31 - 1
# An HLL sketch with 2**14 registers has a standard error below 1%.
SKETCH_BITS = 14


def group_hash_widths(widths: Iterable[int]) -> dict[int, list[int]]:
    """Group widths under their least common multiple, so each group needs one hashing pass.

    A term's bucket at a given width equals its bucket at any multiple, modulo that width.
    """
    groups: list[list[int]] = []
    for width in sorted(set(widths)):
        if groups and math.lcm(*groups[-1], width) <= MAX_HASH_WIDTH:
            groups[-1].append(width)
        else:
            groups.append([width])
    return {math.lcm(*group): group for group in groups}


def count_hash_collisions(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return distinct terms, used buckets, colliding terms and maximum bucket size per width."""
    terms_df = (
        explode_tokens(tokenized)
        .select("token")
        .distinct()
        .select(array("token").alias(TOKENS))
    )
    # Start with an empty bucket per width, so every width is reported even if there are no terms.
    bucket_sizes_df = create_local_dataframe(
        tokenized.sparkSession,
        "num_features int, terms bigint",
        [(width, 0) for width in widths],
    )
    for common_multiple, group in group_hash_widths(widths).items():
        buckets_df = with_term_counts(terms_df, common_multiple, "counts").select(
            explode(unwrap_udt("counts")["indices"]).alias("bucket")
        )
        bucket_sizes_df = bucket_sizes_df.union(
            buckets_df.withColumn("num_features", explode(lit(group)))
            .groupBy("num_features", expr("bucket % num_features"))
            .count()
            .select("num_features", "count")
        )
    return bucket_sizes_df.groupBy("num_features").agg(
        expr("sum(terms) AS terms"),
        expr("count_if(terms > 0) AS used_buckets"),
        expr("sum(if(terms > 1, terms, 0)) AS colliding_terms"),
        expr("max(terms) AS max_bucket_terms"),
    )


def estimate_vocabulary_size(tokenized: DataFrame) -> DataFrame:
    """Return exact ``tokens`` and HLL-estimated ``approx_terms`` per ``split`` and for ``'all'``."""
    # Hash the tokens first because the sketch ignores empty strings.
    sketches_df = (
        explode_tokens(tokenized, "split")
        .groupBy("split")
        .agg(
            expr("count(*) AS tokens"),
            expr(f"hll_sketch_agg(xxhash64(token), {SKETCH_BITS}) AS sketch"),
        )
    )
    zero_counts = [(TRAIN, 0), (TEST, 0)]
    zero_counts_df = create_local_dataframe(
        tokenized.sparkSession, "split string, tokens bigint", zero_counts
    )
    return (
        sketches_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn("split", expr("explode(array(split, 'all'))"))
        .groupBy("split")
        .agg(
            expr("sum(tokens) AS tokens"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_terms"),
        )
    )


def compute_vocabulary_coverage(tokenized: DataFrame, min_count: int) -> DataFrame:
    """Return each ``split``'s coverage by words seen at least ``min_count`` times in training."""
    word_counts_df = (
        explode_tokens(tokenized, "split")
        .groupBy(col("token").alias("word"))
        .agg(
            *(
                expr(f"count_if(split = '{split}') AS {split}")
                for split in (TRAIN, TEST)
            )
        )
    )
    vocabulary_df = materialize(
        word_counts_df.filter(col(TRAIN) >= min_count), "vocabulary"
    )
    num_train_words, num_test_words = vocabulary_df.selectExpr(
        "count(*)", f"count_if({TEST} > 0)"
    ).collect()[0]

    def count_known_tokens(batch: pa.RecordBatch, index: WordIndex) -> pa.RecordBatch:
        doc_indices, _ = index.known_tokens(batch[TOKENS])
        known_counts = np.bincount(doc_indices, minlength=batch.num_rows)
        columns = [
            batch["split"],
            batch[TOKENS].value_lengths(),
            pa.array(known_counts),
        ]
        return pa.record_batch(columns, ["split", "length", "known"])

    schema = StructType.fromDDL("split string, length int, known bigint")
    return (
        Dictionary(vocabulary_df.select("word"))
        .map_documents(tokenized.select("split", TOKENS), count_known_tokens, schema)
        .groupBy("split")
        .agg(
            expr("count(*) AS comment_count"),
            expr("sum(length) AS tokens"),
            expr("sum(known) AS known_tokens"),
            expr(
                f"if(split = '{TRAIN}', {num_train_words}L, {num_test_words}L) AS known_words"
            ),
            expr("count_if(known = 0) AS uncovered_comments"),
        )
    )
