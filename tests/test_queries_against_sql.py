"""Check every query that has a SQL equivalent against the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfit.plans import (
    classifiers,
    classifiers_sql,
    comments,
    comments_sql,
    design,
    design_sql,
    points,
    points_sql,
    prices,
    prices_sql,
    scores,
    scores_sql,
)
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    prices.price_moments_job: prices_sql.PRICE_MOMENTS,
    prices.price_shard_summaries_job: prices_sql.SHARD_SUMMARIES,
    prices.moment_merge_job: prices_sql.RUN_TOTALS,
    prices.price_variance_crosscheck: prices_sql.VARIANCE_CROSSCHECK,
    prices.listing_csv_scan: prices_sql.TITLES_AND_PRICE_TEXTS,
    prices.valid_prices: prices_sql.VALID_PRICES,
    prices.price_reject_report: prices_sql.REJECT_REPORT,
    prices.listing_field_moments: prices_sql.FIELD_MOMENTS,
    prices.price_moments_rollup: prices_sql.PRICE_ROLLUP,
    prices.price_summary_upsert: prices_sql.SUMMARIES_AFTER_WEEKLY_LOADS,
    prices.running_price_moments: prices_sql.RUNNING_MOMENTS,
    prices.price_moments_with_archive: prices_sql.MOMENTS_WITH_ARCHIVE,
    prices.typed_price_moments: prices_sql.TYPED_PRICE_MOMENTS,
    design.vector_width_check: design_sql.VECTOR_WIDTHS,
    design.feature_moments: design_sql.FEATURE_MOMENTS,
    design.cyclic_batch_assignment: design_sql.BATCH_ASSIGNMENT,
    design.normal_equation_sums: design_sql.CROSS_PRODUCT_SUMS,
    design.minibatch_mse_fit: design_sql.MINIBATCH_MSE_WEIGHTS,
    design.minibatch_mae_fit: design_sql.MINIBATCH_MAE_WEIGHTS,
    design.minibatch_l1_fit: design_sql.MINIBATCH_L1_WEIGHTS,
    design.minibatch_l2_fit: design_sql.MINIBATCH_L2_WEIGHTS,
    design.minibatch_mae_l2_fit: design_sql.MINIBATCH_MAE_L2_WEIGHTS,
    design.training_history: design_sql.TRAINING_HISTORY,
    design.robust_fit_predict_job: design_sql.ROBUST_PREDICTIONS,
    design.resumed_descent_fit: design_sql.RESUMED_WEIGHTS,
    design.model_losses: design_sql.MODEL_LOSSES,
    design.mse_gradient: design_sql.MSE_GRADIENT,
    design.mae_subgradient: design_sql.MAE_SUBGRADIENT,
    design.largest_residuals: design_sql.LARGEST_RESIDUALS,
    design.predict_without_intercept: design_sql.LATEST_MODEL_PREDICTIONS,
    design.model_store_roundtrip: design_sql.PREDICTION_MOMENTS,
    points.unpack_points: points_sql.UNPACKED_POINTS,
    points.full_batch_fit: points_sql.FULL_BATCH_WEIGHTS,
    points.learning_rate_sweep: points_sql.ERRORS_BY_RATE_AND_STEP,
    points.per_source_ridge: points_sql.RIDGE_PER_SOURCE,
    points.packed_fit_save_score_job: points_sql.FITTED_PREDICTIONS,
    points.score_with_intercept: points_sql.DEPLOYED_PREDICTIONS,
    points.score_from_sql: points_sql.PREDICTIONS_BY_SOURCE,
    comments.comment_csv_scan: comments_sql.TYPED_COMMENTS,
    comments.comment_csv_column_types: comments_sql.COLUMN_TYPES,
    comments.comment_split_by_id: comments_sql.SPLIT_BY_ID,
    comments.comment_labels_long: comments_sql.LONG_LABELS,
    comments.label_balance: comments_sql.LABEL_BALANCE,
    comments.comment_tokens: comments_sql.TOKENS,
    comments.hashed_term_counts: comments_sql.HASHED_TERM_COUNTS,
    comments.idf_table: comments_sql.TRAINING_IDF,
    comments.tfidf_weights: comments_sql.TFIDF_WEIGHTS,
    comments.comment_embeddings: comments_sql.MEAN_WORD_VECTORS,
    comments.hash_collision_report: comments_sql.HASH_COLLISIONS,
    comments.embedding_vocabulary_coverage: comments_sql.VOCABULARY_COVERAGE,
    classifiers.saved_label_scores: classifiers_sql.LABEL_SCORES,
    classifiers.saved_classifier_report: classifiers_sql.CLASSIFIER_REPORT,
    scores.roc_auc_exact: scores_sql.EXACT_AUC,
    scores.roc_curve: scores_sql.ROC_POINTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since a small query leaves most cores idle."""

    def compare(query, data_dir):
        session = spark.newSession()
        assert_matches_sql(query(session, data_dir), QUERIES_WITH_SQL[query], data_dir)

    tests = [item for item in request.session.items if item.parent is request.node]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_result_matches_sql(comparisons, tables, query):
    comparisons[query, tables].result()
