"""Tests for large-input code paths and the physical plan properties needed to scale."""

import pytest

from tallyfit.operators import dictionary, paging
from tallyfit.plans import classifiers, comments, design, points, prices, scores
from tests.comparing import assert_matches_sql
from tests.test_queries_against_sql import QUERIES_WITH_SQL


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@parametrize_queries(
    comments.comment_embeddings, comments.embedding_vocabulary_coverage
)
def test_result_matches_sql_when_dictionary_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(dictionary, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), QUERIES_WITH_SQL[query], odd_dir)


@parametrize_queries(
    design.mse_gradient, design.model_store_roundtrip, classifiers.saved_label_scores
)
def test_result_matches_sql_when_models_span_multiple_pages(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(paging, "PAGE_ROWS", 4)
    assert_matches_sql(query(spark, odd_dir), QUERIES_WITH_SQL[query], odd_dir)


@parametrize_queries(
    prices.listing_csv_scan,
    points.unpack_points,
    points.score_with_intercept,
    comments.comment_tokens,
    comments.hashed_term_counts,
    comments.comment_split_by_id,
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@parametrize_queries(
    prices.price_reject_report,
    prices.listing_field_moments,
    prices.price_moments_rollup,
    design.feature_moments,
    design.mse_gradient,
    points.score_from_sql,
    points.per_source_ridge,
    scores.roc_auc_binned,
)
def test_aggregates_use_partial_aggregation_and_single_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "partial_" in plan.partition("Exchange")[2]


@parametrize_queries(
    scores.roc_auc_exact, scores.roc_curve, prices.running_price_moments
)
def test_window_queries_pre_aggregate_and_avoid_joins(plan_of, query):
    plan = plan_of(query)
    assert "Join" not in plan and "SinglePartition" not in plan
    assert "partial_" in plan.rpartition("Window")[2]


def test_largest_residuals_applies_group_limit_before_shuffle(plan_of):
    assert (
        "WindowGroupLimit" in plan_of(design.largest_residuals).partition("Exchange")[2]
    )


def test_comment_tokens_tokenizes_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(comments.comment_tokens)
    assert plan.count("UDF(") == 1
    assert "ReadSchema: struct<id:string,comment_text:string>" in plan


@parametrize_queries(
    design.minibatch_mae_fit, design.converged_mae_fit, classifiers.document_label_auc
)
def test_fit_leaves_no_cached_dataframes(spark, odd_dir, query):
    query(spark, odd_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
