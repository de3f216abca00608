"""Queries that train, compare and apply text classifiers (one logistic regression per label)."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.splits import DEFAULT_SEED
from tallyfit.jobs.classification import (
    SWEEP_WIDTHS,
    compare_featurizers,
    evaluate_embeddings,
    sweep_hash_widths,
    train_and_score,
)
from tallyfit.ml.text_classifiers import (
    evaluate_featurizers,
    build_tfidf_featurizer,
    train_classifiers,
)
from tallyfit.operators.cross_products import compute_sparse_cross_products
from tallyfit.operators.label_scoring import evaluate_label_models, score_labels
from tallyfit.operators.labels import to_binary_label
from tallyfit.operators.text import (
    DEFAULT_HASH_WIDTH,
    ID,
    TEXT,
    tokenize,
    with_term_counts,
)
from tallyfit.plans.comments import TFIDF_WIDTH
from tallyfit.sources.comment_files import write_comment_folder
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import (
    create_local_dataframe,
    read_table,
    repartition_if_needed,
    get_table_path,
)

RIDGE_LABEL = "hostile"
RIDGE_WIDTH = 1000


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments", spread=True)


@contextmanager
def _stage_comment_folder(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, int]]:
    """Stage the uploaded files and yield the folder path and an upper bound on fields per record."""
    files_df = read_table(spark, data_dir, "comment_files", spread=True)
    with create_scratch_folder(spark, "comment-files") as path:
        yield path, write_comment_folder(files_df, path)


def tfidf_width_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC AUC per label at three TF-IDF hash widths, starting from raw CSV files."""
    output_path = create_scratch_folder(spark, "width-sweep").path
    with _stage_comment_folder(spark, data_dir) as (input_path, max_fields):
        return sweep_hash_widths(
            spark, input_path, SWEEP_WIDTHS, output_path, max_fields
        )


def word_embedding_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC AUC per label with learned word embeddings, starting from raw CSV files."""
    output_path = create_scratch_folder(spark, "embedding-auc").path
    with _stage_comment_folder(spark, data_dir) as (input_path, max_fields):
        return evaluate_embeddings(
            spark, input_path, DEFAULT_SEED, output_path, max_fields
        )


def featurizer_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three TF-IDF widths and word embeddings on one split, flagging the best per label."""
    return compare_featurizers(
        _read_comments(spark, data_dir), create_scratch_folder(spark, "comparison").path
    )


def tfidf_default_width_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC AUC per label at the default hash width, where collisions are rare."""
    featurizers = {"tfidf": build_tfidf_featurizer(DEFAULT_HASH_WIDTH)}
    return evaluate_featurizers(_read_comments(spark, data_dir), featurizers).drop(
        "variant"
    )


def document_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC AUC per label for long documents joined to a separate labels table."""
    documents_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled_df = repartition_if_needed(
        documents_df.join(labels_df, "doc_id"), get_table_path(data_dir, "documents")
    )
    featurizers = {"tfidf": build_tfidf_featurizer(TFIDF_WIDTH)}
    return evaluate_featurizers(labelled_df, featurizers, "doc_id", "text").drop(
        "variant"
    )


def label_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable label's coefficient per TF-IDF bucket; bucket -1 is the intercept."""
    count_cols = ("train_rows", "train_positives")
    explode_expr = (
        "posexplode(array_prepend(coefficients, intercept)) AS (pos, coefficient)"
    )
    return (
        train_classifiers(_read_comments(spark, data_dir), TFIDF_WIDTH)
        .selectExpr("label_name", *count_cols, explode_expr)
        .selectExpr("label_name", "pos - 1 AS bucket", *count_cols, "coefficient")
    )


def train_and_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifiers, then score held-out and new comments."""
    feed_df = read_table(spark, data_dir, "comment_feed")
    output_path = create_scratch_folder(spark, "feed-scores").path
    return train_and_score(
        _read_comments(spark, data_dir), feed_df, TFIDF_WIDTH, output_path
    )


def saved_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's margin, probability and predicted class for each saved label model."""
    tokenized_df = tokenize(_read_comments(spark, data_dir).select(ID, TEXT))
    return score_labels(tokenized_df, read_table(spark, data_dir, "label_models"), ID)


def saved_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and ROC AUC on comments rated for its label."""
    models_df = read_table(spark, data_dir, "label_models")
    return evaluate_label_models(_read_comments(spark, data_dir), models_df)


def wide_sparse_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit closed-form ridge regression of the hostile label on hashed term counts.

    Returns one weight per non-empty hash bucket.
    """
    ratings_df = _read_comments(spark, data_dir).select(
        TEXT, to_binary_label(RIDGE_LABEL).alias("label")
    )
    train_df = with_term_counts(
        tokenize(ratings_df.filter("label IS NOT NULL")), RIDGE_WIDTH, "features"
    )
    sums = compute_sparse_cross_products(train_df, RIDGE_WIDTH)
    weights = sums.solve_ridge(1.0)
    weight_rows = [
        (i, weights[i], sums.n) for i in range(RIDGE_WIDTH) if sums.totals[i, i] > 0
    ]
    return create_local_dataframe(
        spark, "bucket int, weight double, n bigint", weight_rows
    )
