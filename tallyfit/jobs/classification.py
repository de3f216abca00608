"""Jobs that split labelled comments, compare featurizers, and train and save classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyfit.functions.splits import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    TEST,
    split_by_key,
)
from tallyfit.ml.skip_gram import SkipGram
from tallyfit.ml.text_classifiers import (
    CLASSIFIERS_SCHEMA,
    evaluate_featurizers,
    build_tfidf_featurizer,
    train_classifiers,
)
from tallyfit.operators.label_scoring import score_labels
from tallyfit.operators.splits import with_exact_split
from tallyfit.operators.text import ID, TEXT, tokenize
from tallyfit.sources.comment_files import (
    read_comment_folder,
    read_typed_folder,
    store_comments,
)
from tallyfit.sources.record_files import DEFAULT_MAX_FIELDS
from tallyfit.sources.tables import write_table

SWEEP_WIDTHS = (500, 1000, 2000)


def write_train_test_split(
    df: DataFrame,
    key_col: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Write an exact-size random split, with all columns, to ``sets`` partitioned by ``split``."""
    split_df = with_exact_split(df, key_col, seed, test_fraction)
    return write_table(split_df, f"{output_dir}/sets", ["split"])


def load_typed_comments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Load a directory of comment CSV files into the ``typed`` table, overwriting it.

    Column names come from the header, and types are inferred from all records.
    """
    return write_table(
        read_typed_folder(spark, input_dir, max_fields), f"{output_dir}/typed"
    )


def _load_comments(
    spark: SparkSession, input_dir: str, output_dir: str, max_fields: int
) -> DataFrame:
    # Each CSV file is read whole by one task; the Parquet copy splits evenly without a shuffle.
    records_df = read_comment_folder(spark, input_dir, max_fields)
    return store_comments(records_df, f"{output_dir}/comments")


def sweep_hash_widths(
    spark: SparkSession,
    input_dir: str,
    widths: Sequence[int],
    output_dir: str,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Compute test ROC AUC per label and TF-IDF width from a directory of comment CSV files.

    Overwrites the typed and quarantined ``comments`` and the ``metrics`` table.
    """
    featurizers = {str(width): build_tfidf_featurizer(width) for width in widths}
    comments_df = _load_comments(spark, input_dir, output_dir, max_fields)
    metrics_df = evaluate_featurizers(comments_df, featurizers)
    width_metrics_df = metrics_df.selectExpr(
        "int(variant) AS num_features", "* EXCEPT (variant)"
    )
    return write_table(width_metrics_df.hint("rebalance"), f"{output_dir}/metrics")


def evaluate_embeddings(
    spark: SparkSession,
    input_dir: str,
    seed: int,
    output_dir: str,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Compute test ROC AUC per label for word embeddings from a directory of comment CSV files.

    Overwrites the typed and quarantined ``comments`` and the ``metrics`` table.
    """
    featurizers = {"embedding": SkipGram(seed=seed)}
    comments_df = _load_comments(spark, input_dir, output_dir, max_fields)
    metrics_df = evaluate_featurizers(comments_df, featurizers)
    return write_table(
        metrics_df.drop("variant").hint("rebalance"), f"{output_dir}/metrics"
    )


def compare_featurizers(
    comments_df: DataFrame,
    output_dir: str,
    widths: Sequence[int] = SWEEP_WIDTHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a ``comparison`` of TF-IDF widths and embeddings, flagging the best AUC per label."""
    featurizers = {"embedding": SkipGram(seed=seed)}
    featurizers.update(
        {f"tfidf_{width}": build_tfidf_featurizer(width) for width in widths}
    )
    max_auc = F.max("auc").over(Window.partitionBy("label_name"))
    is_best = coalesce(col("auc") == max_auc, lit(False))
    metrics_df = evaluate_featurizers(comments_df, featurizers)
    return write_table(
        metrics_df.withColumn("is_best", is_best), f"{output_dir}/comparison"
    )


def load_label_models(spark: SparkSession, path: str) -> DataFrame:
    """Load saved classifiers as per-label models on raw term counts, for batch or stream scoring.

    IDF weights are multiplied into the coefficients. Without ``idf``, the coefficients are assumed
    to apply to raw counts already.
    """
    idf_weighted_sql = (
        "zip_with(coefficients, idf, (coefficient, weight) -> coefficient * weight)"
    )
    classifiers_df = spark.read.schema(CLASSIFIERS_SCHEMA).parquet(path)
    coefficients_sql = f"coalesce({idf_weighted_sql}, coefficients) AS coefficients"
    return classifiers_df.selectExpr("label_name", "intercept", coefficients_sql)


def train_and_score(
    comments_df: DataFrame, feed_df: DataFrame, width: int, output_dir: str
) -> DataFrame:
    """Train on the labelled comments, then score the test split and the deduplicated feed.

    Overwrites ``classifiers`` and ``scores``. Scoring uses the classifiers reloaded from storage.
    """
    classifiers_path = f"{output_dir}/classifiers"
    write_table(
        train_classifiers(comments_df, width).hint("rebalance"), classifiers_path
    )
    test_df = comments_df.filter(split_by_key(ID) == TEST).selectExpr(
        f"'{TEST}' AS origin", ID, TEXT
    )
    deduped_feed_df = feed_df.selectExpr("'feed' AS origin", ID, TEXT).dropDuplicates(
        [ID]
    )
    models_df = load_label_models(comments_df.sparkSession, classifiers_path)
    scores_df = score_labels(
        tokenize(test_df.union(deduped_feed_df)), models_df, "origin", ID
    )
    return write_table(scores_df, f"{output_dir}/scores")
