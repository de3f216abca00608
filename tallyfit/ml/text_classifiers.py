"""Train one text classifier per label and evaluate it on held-out documents.

The train/test split is determined by document id, so every featurizer sees the same split. Neither
featurizers nor classifiers are ever fitted on test documents.
"""

import functools
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from tallyfit.functions.splits import TEST, TRAIN, split_by_key
from tallyfit.ml.multilabel import MultiLabelLogistic, label_margin
from tallyfit.operators.caching import cached
from tallyfit.operators.labels import get_label_columns, to_binary_label
from tallyfit.operators.roc import compute_exact_auc
from tallyfit.operators.text import ID, TEXT, TOKENS, tokenize
from tallyfit.session import run_concurrently, get_task_slots
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import create_local_dataframe, write_table

# Logistic regression runs one job per iteration, and a task processes a million tokens in
# milliseconds. Scheduling overhead is comparable, so each fit uses a few large tasks and concurrent
# fits keep the cluster utilized.
MIN_TOKENS_PER_TASK = 1_000_000
MAX_TOKENS_PER_TASK = 16_000_000
# Fits run concurrently up to this many queued tasks per slot. Each caches its own copy of the
# features, so they run sequentially when the corpus is large enough to saturate the cluster.
QUEUED_TASKS_PER_SLOT = 16
MAX_CONCURRENT_FITS = 24

METRICS_SCHEMA = "variant string, label_name string, test_rows bigint, test_positives bigint, auc double"
CLASSIFIERS_SCHEMA = (
    "label_name string, train_rows bigint, train_positives bigint,"
    " intercept double, coefficients array<double>, idf array<double>"
)


def build_tfidf_featurizer(width: int) -> Pipeline:
    """Build a TF-IDF pipeline that hashes terms into ``width`` features."""
    hashing_tf = HashingTF(inputCol=TOKENS, outputCol="counts", numFeatures=width)
    return Pipeline(stages=[hashing_tf, IDF(inputCol="counts", outputCol="features")])


class _LabelCounts(NamedTuple):
    """Counts of labeled and positive documents for one label in one split."""

    rows: int = 0
    positives: int = 0


@dataclass(frozen=True)
class _LabelStats:
    name: str
    column: str
    train: _LabelCounts
    test: _LabelCounts


@dataclass(frozen=True)
class _Corpus:
    """Cached ``id, split, tokens`` and label columns, with the statistics used to plan training."""

    documents: DataFrame
    labels: list[_LabelStats]
    training_tokens: int

    def side(self, split: str) -> DataFrame:
        """Return the documents in the given split (train or test)."""
        return self.documents.filter(col("split") == split)

    @property
    def trainable(self) -> list[_LabelStats]:
        """The labels that have both classes in the training set."""
        return [
            label
            for label in self.labels
            if 0 < label.train.positives < label.train.rows
        ]

    @property
    def training_tasks(self) -> int:
        """The maximum number of tasks per training iteration."""
        min_tasks = math.ceil(self.training_tokens / MAX_TOKENS_PER_TASK)
        max_tasks = math.ceil(self.training_tokens / MIN_TOKENS_PER_TASK)
        return max(
            1,
            min_tasks,
            min(max_tasks, get_task_slots(self.documents.sparkSession) // 2),
        )

    @property
    def concurrent_fits(self) -> int:
        """The maximum number of concurrent logistic regression fits."""
        max_queued_tasks = QUEUED_TASKS_PER_SLOT * get_task_slots(
            self.documents.sparkSession
        )
        return max(1, min(MAX_CONCURRENT_FITS, max_queued_tasks // self.training_tasks))


@contextmanager
def _prepare_corpus(
    documents: DataFrame, id_col: str, text_col: str
) -> Iterator[_Corpus]:
    # Alias labels to safe column names, since the originals come from a file and can be arbitrary.
    label_names = get_label_columns(documents.columns, id_col, text_col)
    label_cols = [f"label_{i}" for i in range(len(label_names))]
    label_exprs = [
        to_binary_label(name).alias(column)
        for name, column in zip(label_names, label_cols)
    ]
    key_exprs = xxhash64(id_col).alias(ID), split_by_key(id_col).alias("split")
    labeled_df = documents.select(*key_exprs, text_col, *label_exprs)
    with cached(tokenize(labeled_df, text_col)) as tokenized_df:
        stats_df = tokenized_df.groupBy("split").agg(
            expr(f"sum(size({TOKENS})) AS tokens"),
            *(expr(f"array(count({c}), count_if({c} = 1)) AS {c}") for c in label_cols),
        )
        stats_by_split = {row.split: row.asDict() for row in stats_df.collect()}
        train = stats_by_split.get(TRAIN, {})
        test = stats_by_split.get(TEST, {})
        labels = [
            _LabelStats(
                name,
                column,
                _LabelCounts(*train.get(column, ())),
                _LabelCounts(*test.get(column, ())),
            )
            for name, column in zip(label_names, label_cols)
        ]
        yield _Corpus(tokenized_df, labels, train.get("tokens", 0))


def _train(corpus: _Corpus, featurizer: Estimator) -> tuple[Transformer, PipelineModel]:
    """Fit the featurizer and one classifier per trainable label, and return both models."""
    train_df = corpus.side(TRAIN)
    label_cols = [label.column for label in corpus.trainable]
    feature_model = featurizer.fit(train_df)
    logistic = MultiLabelLogistic(
        labelCols=label_cols, parallelism=corpus.concurrent_fits
    )
    # Write the features out to truncate their lineage, which every iteration of every fit serializes.
    with create_scratch_folder(train_df.sparkSession, "features") as path:
        features_df = write_table(
            feature_model.transform(train_df).select("features", *label_cols), path
        )
        return feature_model, logistic.fit(features_df.coalesce(corpus.training_tasks))


def _score_test_set(corpus: _Corpus, variant: str, featurizer: Estimator) -> DataFrame:
    feature_model, classifiers = _train(corpus, featurizer)
    score_structs = [
        struct(
            lit(label.name).alias("label_name"),
            label_margin(label.column).alias("score"),
            col(label.column).alias("truth"),
        )
        for label in corpus.trainable
    ]
    scored_df = classifiers.transform(feature_model.transform(corpus.side(TEST)))
    return scored_df.select(
        lit(variant).alias("variant"), inline(array(*score_structs))
    )


def _compute_test_aucs(
    corpus: _Corpus, featurizers: Mapping[str, Estimator]
) -> dict[tuple, float | None]:
    scoring_fns = [
        functools.partial(_score_test_set, corpus, *item)
        for item in featurizers.items()
    ]
    parallelism = max(1, corpus.concurrent_fits // len(corpus.trainable))
    score_dfs = run_concurrently(
        corpus.documents.sparkSession, scoring_fns, parallelism
    )
    with cached(functools.reduce(DataFrame.union, score_dfs)) as all_scores_df:
        auc_rows = compute_exact_auc(all_scores_df, ["variant", "label_name"]).collect()
    return {(row.variant, row.label_name): row.auc for row in auc_rows}


def evaluate_featurizers(
    documents: DataFrame,
    featurizers: Mapping[str, Estimator],
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return the held-out ROC ``auc`` and test counts for each named featurizer and label.

    A featurizer is any estimator that turns ``tokens`` into ``features``. The texts are tokenized
    once for all featurizers. The AUC is null for a label that is missing a class in either split.
    """
    with _prepare_corpus(documents, id_col, text_col) as corpus:
        aucs = (
            _compute_test_aucs(corpus, featurizers)
            if corpus.trainable and featurizers
            else {}
        )
    metrics = [
        (variant, label.name, *label.test, aucs.get((variant, label.name)))
        for variant in featurizers
        for label in corpus.labels
    ]
    return create_local_dataframe(documents.sparkSession, METRICS_SCHEMA, metrics)


def train_classifiers(comments_df: DataFrame, width: int) -> DataFrame:
    """Train a classifier for each label that has both classes in the training set.

    Returns one ``CLASSIFIERS_SCHEMA`` row per classifier. The coefficients apply to TF-IDF
    features; ``idf`` holds the weights that convert term counts to those features.
    """
    rows = []
    with _prepare_corpus(comments_df, ID, TEXT) as corpus:
        if corpus.trainable:
            feature_model, classifiers = _train(corpus, build_tfidf_featurizer(width))
            idf = feature_model.stages[-1].idf.toArray()
            rows = [
                (
                    label.name,
                    *label.train,
                    model.intercept,
                    model.coefficients.toArray(),
                    idf,
                )
                for label, model in zip(corpus.trainable, classifiers.stages)
            ]
    return create_local_dataframe(comments_df.sparkSession, CLASSIFIERS_SCHEMA, rows)
