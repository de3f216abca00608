"""Tests for ROC AUC, ROC curves and the range-partitioned ordering they rely on."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from tallyfit.operators.ordering import (
    SLICE,
    Ranking,
    compute_range_boundaries,
    with_slice,
)
from tallyfit.operators.roc import (
    compute_exact_auc,
    merge_sketches,
    compute_roc_points,
    sketch_scores,
    with_sketched_auc,
)
from tallyfit.sources.tables import create_local_dataframe
from tests import brute_force
from tests.comparing import assert_rows_equal

SCORES_SCHEMA = "score double, truth int"


def test_tied_scores_get_half_credit(spark):
    scores_df = create_local_dataframe(
        spark, SCORES_SCHEMA, [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    )
    assert_rows_equal(compute_exact_auc(scores_df), [(2, 2, 0.875)])
    expected_points = [
        (1, 0.8, 1, 0, 0.5, 0.0),
        (2, 0.4, 2, 1, 1.0, 0.5),
        (3, 0.1, 2, 2, 1.0, 1.0),
    ]
    assert_rows_equal(compute_roc_points(scores_df), expected_points)


def test_exact_auc_matches_brute_force_and_spark_ml(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 1500)
    scores = np.rint(40 * (labels + rng.normal(size=1500)))
    scores_df = create_local_dataframe(spark, SCORES_SCHEMA, zip(scores + 0.0, labels))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="truth", numBins=0
    )
    auc = compute_exact_auc(scores_df).first().auc
    assert auc == pytest.approx(brute_force.auc(scores, labels), abs=1e-12)
    assert auc == pytest.approx(evaluator.evaluate(scores_df), abs=1e-12)


def test_merged_sketches_are_compact_and_approximate_exact_auc(spark):
    scores_df = (
        spark.range(0, 300_000, 1, 6)
        .selectExpr(
            "id DIV 20000 AS part", "int(rand(1) < 0.2) AS truth", "randn(100) AS noise"
        )
        .selectExpr(
            "part",
            "truth",
            "explode(map('smooth', truth + noise, 'tied', rint(truth + noise),"
            " 'skewed', exp(20 * (truth + noise)))) AS (scorer, score)",
        )
    )
    merged_df = merge_sketches(sketch_scores(scores_df, ["scorer", "part"]), ["scorer"])
    estimated_df = with_sketched_auc(merged_df).select(
        "scorer", "positives", "negatives", "auc"
    )
    assert_rows_equal(
        estimated_df,
        compute_exact_auc(scores_df, ["scorer"]).collect(),
        tolerance=0.003,
    )
    assert merged_df.selectExpr("max(length(negative_sketch))").first()[0] < 64_000


def test_range_partitions_are_balanced_for_skewed_keys(spark):
    df = spark.range(60_000).selectExpr("if(id < 40000, id, id * id * id) AS key")
    sliced_df = with_slice(df, col("key"), compute_range_boundaries(df, col("key"), 30))
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE).count().collect())
        < 2 * 60_000 / 30
    )


def test_overestimated_max_rows_does_not_create_oversized_partitions(spark):
    df = spark.range(60_000).filter("id % 20 = 0")
    sliced_df = with_slice(
        df, col("id"), compute_range_boundaries(df, col("id"), 30, max_rows=60_000)
    )
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE).count().collect())
        < 60_000 / 30
    )


def test_ranks_are_exact_for_keys_beyond_double_precision(spark):
    keys = sorted(
        [-(2**63), 2**63 - 1, *(2**62 + 37 * i for i in range(500)), *range(-9, 9)]
    )
    ranking = Ranking(
        create_local_dataframe(spark, "key bigint", zip(keys)).repartition(5), ["key"]
    )
    assert_rows_equal(ranking.numbered("rank").select("rank", "key"), enumerate(keys))
    rows_by_rank = ranking.rows_at([0, 300, len(keys) - 1])
    assert {rank: row.key for rank, row in rows_by_rank.items()} == {
        rank: keys[rank] for rank in rows_by_rank
    }
    assert len(rows_by_rank) == 3
