"""Tests for queries with no SQL equivalent: closed-form fits, trained models, samples and sketches."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyfit.plans import classifiers, comments, design, prices, scores
from tallyfit.plans.comments import COMMENT_LABELS
from tallyfit.plans.comments_sql import bucket_sql, hashed_tokens_sql
from tallyfit.plans.points import fitted_model_errors_job
from tallyfit.plans.prices_sql import PRICE_MOMENTS
from tallyfit.plans.scores_sql import EXACT_AUC
from tests import brute_force
from tests.brute_force import is_valid_vector, is_in_test_split, read_table_rows
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb_connection,
)


def build_term_count_matrix(data_dir, ids, width):
    sql = f"WITH {hashed_tokens_sql('forum_comments')} SELECT id, {bucket_sql(width)} FROM hashed"
    counts = np.zeros((len(ids), width))
    index_by_id = {key: i for i, key in enumerate(ids)}
    for key, bucket in create_duckdb_connection(data_dir).execute(sql).fetchall():
        if key in index_by_id:
            counts[index_by_id[key], bucket] += 1
    return counts


def read_valid_points(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "packed_points")
        if is_valid_vector(row["features"], 4)
    ]


def to_design_matrix_and_labels(points):
    packed = np.array([point["features"] for point in points])
    return np.column_stack([packed[:, :3], np.ones(len(packed))]), packed[:, 3]


def read_uploaded_comments(data_dir):
    records = []
    for file in read_table_rows(data_dir, "comment_files"):
        header, *rows = brute_force.parse_csv_rows(file["csv_text"]) or [None]
        records += [
            dict(zip(header, row)) for row in rows if len(row) == len(header) and row[0]
        ]
    label_values = {"0": 0, "1": 1}
    return [
        {**row, **{name: label_values.get(row[name]) for name in COMMENT_LABELS}}
        for row in records
    ]


def get_trainable_labels(data_dir):
    train_rows = [
        row
        for row in read_table_rows(data_dir, "forum_comments")
        if not is_in_test_split(row["id"])
    ]
    return {
        label
        for label in COMMENT_LABELS
        if {0, 1} <= {row[label] for row in train_rows}
    }


def assert_held_out_metrics(
    metrics, labeled_rows, labels=COMMENT_LABELS, key_col="id", least_auc=0.65
):
    assert sorted(row.label_name for row in metrics) == sorted(labels)
    for row in metrics:
        test_counts = Counter(
            item[row.label_name]
            for item in labeled_rows
            if is_in_test_split(item[key_col])
        )
        train_counts = Counter(
            item[row.label_name]
            for item in labeled_rows
            if not is_in_test_split(item[key_col])
        )
        assert (row.test_rows, row.test_positives) == (
            test_counts[0] + test_counts[1],
            test_counts[1],
        )
        assert (row.auc is not None) == all(
            (test_counts[0], test_counts[1], train_counts[0], train_counts[1])
        )
        if min(test_counts[0], test_counts[1]) >= 50:
            assert row.auc >= least_auc


def test_listing_price_regression(spark, data_dir):
    records = [
        row["raw_record"] for row in read_table_rows(data_dir, "listing_records")
    ]
    fields = [
        row[9:14] for record in records for row in brute_force.parse_csv_rows(record)
    ]
    parsed_rows = [list(map(brute_force.number, row)) for row in fields]
    valid_rows = np.array([row for row in parsed_rows if is_valid_vector(row, 5)])
    weights = brute_force.ridge(
        np.column_stack([valid_rows[:, 1:], np.ones(len(valid_rows))]), valid_rows[:, 0]
    )
    terms = ("min_nights", "beds", "reviews", "open_days", "intercept")
    expected = [(term, weight, len(valid_rows)) for term, weight in zip(terms, weights)]
    assert_rows_equal(prices.listing_price_regression(spark, data_dir), expected)


def test_sampled_price_moments(spark, sample_dir):
    total, mean, variance = (
        create_duckdb_connection(sample_dir).execute(PRICE_MOMENTS).fetchone()
    )
    (sample,) = prices.sampled_price_moments(spark, sample_dir).collect()
    assert abs(sample.n - total / 10) <= 2 * math.sqrt(total)
    assert abs(sample.mean - mean) <= 6 * math.sqrt(variance / sample.n)
    assert sample.std_error == pytest.approx(math.sqrt(sample.var_samp / sample.n))


@pytest.mark.parametrize(
    ("query", "strength"), [(design.exact_least_squares, 0), (design.exact_ridge, 1)]
)
def test_exact_fits(spark, data_dir, query, strength):
    _, features, labels = brute_force.load_design_matrix(data_dir)
    weights = brute_force.ridge(features, labels, strength)
    assert_rows_equal(
        query(spark, data_dir), [(i, w, len(labels)) for i, w in enumerate(weights)]
    )


def test_fit_requests(spark, data_dir):
    _, features, labels = brute_force.load_design_matrix(data_dir)
    defaults = (None, "MSE", "none", False, 0.001, 1.0, 300, 34)
    expected = []
    for request in read_table_rows(data_dir, "fit_requests"):
        pairs = zip(request.values(), defaults)
        params = [default if value is None else value for value, default in pairs]
        (
            request_id,
            loss,
            penalty,
            use_exact,
            learning_rate,
            strength,
            steps,
            num_batches,
        ) = params
        is_supported = loss in ("MSE", "MAE") and penalty in ("none", "l1", "l2")
        if not (is_supported and all(0 < number < math.inf for number in params[4:])):
            expected.append((request_id, -1, "rejected", None))
            continue
        if use_exact and loss == "MSE" and penalty != "l1":
            solver = "exact"
            weights = brute_force.ridge(features, labels, strength * (penalty == "l2"))
        else:
            options = {
                "loss": loss,
                "penalty": penalty,
                "rate": learning_rate,
                "steps": steps,
            }
            initial_weights = [math.log(2)] * 55
            batch_size = math.ceil(len(labels) / num_batches)
            solver = "descent"
            weights = brute_force.descend(
                features, labels, initial_weights, batch_size=batch_size, **options
            )
        expected += [
            (request_id, pos, solver, weight) for pos, weight in enumerate(weights)
        ]
    assert_rows_equal(design.fit_requests_job(spark, data_dir), expected)


def test_converged_mae_fit(spark, data_dir):
    _, features, labels = brute_force.load_design_matrix(data_dir)
    weight_rows = sorted(design.converged_mae_fit(spark, data_dir).collect())
    mae = np.abs(features @ [row.weight for row in weight_rows] - labels).mean()
    assert [(row.n, row.mae) for row in weight_rows] == [
        (len(labels), pytest.approx(mae))
    ] * 55
    assert mae <= 1.009 * brute_force.estimate_min_mae(features, labels)


def test_scaled_descent_fit(spark, data_dir):
    _, features, labels = brute_force.load_design_matrix(data_dir)
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    scaled = np.column_stack(
        [(features - features.mean(axis=0)) / stddevs, np.ones(len(labels))]
    )
    options = {"loss": "MSE", "penalty": "none", "rate": 0.01, "steps": 200}
    scaled_weights = brute_force.descend(
        scaled, labels, np.zeros(56), batch_size=len(labels), **options
    )
    weights = scaled_weights[:55] / stddevs
    weights = [*weights, scaled_weights[55] - weights @ features.mean(axis=0)]
    assert_rows_equal(
        design.scaled_descent_fit(spark, data_dir),
        zip(range(56), scaled_weights, weights),
    )


def test_ridge_holdout_sweep(spark, data_dir):
    keys, features, labels = brute_force.load_design_matrix(data_dir)
    test_mask = np.array([is_in_test_split(key) for key in keys])
    expected = []
    for strength in (0, 1, 10, 100, 1000):
        weights = brute_force.ridge(features[~test_mask], labels[~test_mask], strength)
        for split, mask in (("train", ~test_mask), ("test", test_mask)):
            errors = np.abs(features[mask] @ weights - labels[mask])
            expected.append(
                (strength, split, len(errors), (errors**2).mean(), errors.mean())
            )
    assert_rows_equal(design.ridge_holdout_sweep(spark, data_dir), expected)


def test_approx_error_quantiles(spark, data_dir):
    _, features, labels = brute_force.load_design_matrix(data_dir)
    models = {
        row["model_id"]: row["weights"]
        for row in read_table_rows(data_dir, "linear_models")
    }
    valid_ids = sorted(
        model_id for model_id, weights in models.items() if is_valid_vector(weights, 55)
    )
    actual = sorted(design.approx_error_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (k, p, len(labels)) for k in valid_ids for p in (50, 90, 99)
    ]
    for row in actual:
        errors = np.sort(np.abs(features @ models[row.model_id] - labels))
        lower_bound = errors[max(1, math.floor(row.n * (row.pct - 0.2) / 100)) - 1]
        upper_bound = errors[min(row.n - 1, math.ceil(row.n * (row.pct + 0.2) / 100))]
        assert lower_bound * (1 - 1e-9) <= row.abs_error <= upper_bound * (1 + 1e-9)


def test_wide_sparse_ridge(spark, data_dir):
    labeled_rows = [
        row
        for row in read_table_rows(data_dir, "forum_comments")
        if row["hostile"] in (0, 1)
    ]
    counts = build_term_count_matrix(
        data_dir, [row["id"] for row in labeled_rows], 1000
    )
    weights = brute_force.ridge(
        counts, np.array([row["hostile"] for row in labeled_rows]), 1.0
    )
    expected = [
        (int(i), weights[i], len(labeled_rows))
        for i in np.flatnonzero(counts.any(axis=0))
    ]
    assert_rows_equal(classifiers.wide_sparse_ridge(spark, data_dir), expected)


def test_comment_random_split(spark, data_dir):
    ids = sorted(row["id"] for row in read_table_rows(data_dir, "forum_comments"))
    actual = sorted(comments.comment_random_split(spark, data_dir).collect())
    test_mask = [row.split == "test" for row in actual]
    assert [row.id for row in actual] == ids
    assert sum(test_mask) == math.ceil(len(ids) / 4)
    assert abs(np.mean(test_mask[: len(ids) // 2]) - 0.25) < 2.5 / math.sqrt(
        len(ids) // 2
    )


def test_approx_vocabulary_size(spark, data_dir):
    tokens_by_split = {"train": [], "test": [], "all": []}
    for row in read_table_rows(data_dir, "forum_comments"):
        for split in ("all", "test" if is_in_test_split(row["id"]) else "train"):
            tokens_by_split[split] += brute_force.tokenize_text(row["comment_text"])
    actual = comments.approx_vocabulary_size(spark, data_dir).collect()
    assert {row.split: row[1:] for row in actual} == {
        split: (len(tokens), pytest.approx(len(set(tokens)), rel=0.03, abs=2))
        for split, tokens in tokens_by_split.items()
    }


def test_word_embedding_fit(spark, data_dir):
    train_rows = [
        row
        for row in read_table_rows(data_dir, "forum_comments")
        if not is_in_test_split(row["id"])
    ]
    word_counts = Counter(
        word
        for row in train_rows
        for word in brute_force.tokenize_text(row["comment_text"])
    )
    by_word = comments.word_embedding_fit(spark, data_dir).toPandas().groupby("word")
    assert by_word.train_count.max().to_dict() == {
        word: n for word, n in word_counts.items() if n >= 5
    }
    assert by_word.pos.apply(
        lambda positions: sorted(positions) == list(range(100))
    ).all()
    assert by_word.component.apply(
        lambda vector: np.isfinite(vector).all() and vector.any()
    ).all()


def test_spam_words_have_above_average_cosine_similarity(spark, larger_sample_dir):
    doc_freq, spam_doc_freq = Counter(), Counter()
    for row in read_table_rows(larger_sample_dir, "forum_comments"):
        words = (
            set()
            if is_in_test_split(row["id"])
            else set(brute_force.tokenize_text(row["comment_text"]))
        )
        doc_freq.update(words)
        spam_doc_freq.update(words if row["spam"] == 1 else ())
    components = (
        comments.word_embedding_fit(spark, larger_sample_dir).toArrow().to_pandas()
    )
    vectors = components.pivot(index="word", columns="pos", values="component")
    spam_words = [
        word for word, n in doc_freq.items() if n >= 20 and spam_doc_freq[word] > n / 2
    ]

    def mean_cosine(rows):
        total = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).sum(axis=0)
        return (total @ total - len(rows)) / (len(rows) * (len(rows) - 1))

    assert len(spam_words) >= 10
    assert (
        mean_cosine(vectors.loc[spam_words].to_numpy())
        > mean_cosine(vectors.to_numpy()) + 0.1
    )


def test_fitted_model_errors(spark, data_dir):
    points_by_split = {"train": [], "test": []}
    for point in read_valid_points(data_dir):
        points_by_split[
            "test" if is_in_test_split(point["point_id"]) else "train"
        ].append(point)
    (features, labels), weights = to_design_matrix_and_labels(
        points_by_split["train"]
    ), np.zeros(4)
    for _ in range(200):
        gradient = 2 * (features @ weights - labels) @ features
        weights -= 0.1 * gradient / len(labels) * (np.linalg.norm(gradient) >= 1e-4)
    expected = []
    for split, points in points_by_split.items():
        features, labels = to_design_matrix_and_labels(points)
        residuals = features @ weights - labels
        expected.append(
            (split, len(points), np.mean(residuals**2), np.mean(np.abs(residuals)))
        )
    assert_rows_equal(fitted_model_errors_job(spark, data_dir), expected)


def test_tfidf_width_sweep(spark, data_dir):
    metrics = classifiers.tfidf_width_sweep_job(spark, data_dir).collect()
    for width in (500, 1000, 2000):
        width_metrics = [row for row in metrics if row.num_features == width]
        assert_held_out_metrics(width_metrics, read_uploaded_comments(data_dir))


def test_word_embedding_auc(spark, data_dir):
    metrics = classifiers.word_embedding_auc_job(spark, data_dir).collect()
    assert_held_out_metrics(metrics, read_uploaded_comments(data_dir))


def test_featurizer_comparison(spark, sample_dir):
    metrics = classifiers.featurizer_comparison_job(spark, sample_dir).collect()
    for variant in ("tfidf_500", "tfidf_1000", "tfidf_2000", "embedding"):
        variant_metrics = [row for row in metrics if row.variant == variant]
        assert_held_out_metrics(
            variant_metrics, read_table_rows(sample_dir, "forum_comments")
        )
    for row in metrics:
        label_aucs = [
            other.auc for other in metrics if other.label_name == row.label_name
        ]
        assert row.is_best == (row.auc is not None and row.auc == max(label_aucs))


def test_tfidf_default_width_auc(spark, sample_dir):
    metrics = classifiers.tfidf_default_width_auc(spark, sample_dir).collect()
    assert_held_out_metrics(metrics, read_table_rows(sample_dir, "forum_comments"))


def test_document_label_auc(spark, data_dir):
    doc_ids = {row["doc_id"] for row in read_table_rows(data_dir, "documents")}
    labeled_rows = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] in doc_ids
    ]
    metrics = classifiers.document_label_auc(spark, data_dir).collect()
    assert_held_out_metrics(
        metrics, labeled_rows, ("quality", "toxic"), "doc_id", least_auc=0.6
    )
    assert next(row.auc for row in metrics if row.label_name == "quality") >= 0.6


def test_label_classifier_fit(spark, data_dir):
    train_rows = [
        row
        for row in read_table_rows(data_dir, "forum_comments")
        if not is_in_test_split(row["id"])
    ]
    counts = build_term_count_matrix(data_dir, [row["id"] for row in train_rows], 2000)
    doc_freq = (counts > 0).sum(axis=0)
    features = counts * np.log((len(train_rows) + 1) / (doc_freq + 1))
    models_pdf = (
        classifiers.label_classifier_fit(spark, data_dir)
        .toPandas()
        .sort_values("bucket")
    )
    assert set(models_pdf.label_name) == get_trainable_labels(data_dir)
    for label, model in models_pdf.groupby("label_name"):
        labeled_mask = np.array([row[label] in (0, 1) for row in train_rows])
        y_true = np.array([row[label] == 1 for row in train_rows])[labeled_mask]
        intercept, *coefficients = model.coefficient
        margins = features[labeled_mask] @ coefficients + intercept
        positive_rate = y_true.mean()
        baseline_loss = -positive_rate * np.log(positive_rate) - (
            1 - positive_rate
        ) * np.log(1 - positive_rate)
        assert list(model.bucket) == list(range(-1, 2000))
        assert set(zip(model.train_rows, model.train_positives)) == {
            (len(y_true), y_true.sum())
        }
        assert not np.array(coefficients)[doc_freq == 0].any()
        assert (
            np.logaddexp(0, np.where(y_true, -margins, margins)).mean()
            <= 0.7 * baseline_loss
        )


def test_train_and_score_feed(spark, data_dir):
    test_rows = [
        row
        for row in read_table_rows(data_dir, "forum_comments")
        if is_in_test_split(row["id"])
    ]
    texts = {("test", row["id"]): row["comment_text"] for row in test_rows}
    texts |= {
        ("feed", r["id"]): r["comment_text"]
        for r in read_table_rows(data_dir, "comment_feed")
    }
    scored = classifiers.train_and_score_feed(spark, data_dir).collect()
    expected_keys = [
        (*key, label) for label in get_trainable_labels(data_dir) for key in texts
    ]
    assert sorted(row[:3] for row in scored) == sorted(expected_keys)
    margin_by_text = {}
    for row in scored:
        assert row.probability == pytest.approx(
            0.5 + 0.5 * math.tanh(row.margin / 2), abs=1e-12
        )
        assert row.prediction == (row.probability > 0.5)
        assert (
            margin_by_text.setdefault(
                (texts[row[:2]] or "", row.label_name), row.margin
            )
            == row.margin
        )
    margins = {row[:3]: row.margin for row in scored}
    hostile_margins = [margins["test", row["id"], "hostile"] for row in test_rows]
    assert (
        brute_force.auc(hostile_margins, [row["hostile"] for row in test_rows]) >= 0.65
    )


def test_roc_auc_binned(spark, data_dir):
    assert_matches_sql(
        scores.roc_auc_binned(spark, data_dir), EXACT_AUC, data_dir, tolerance=0.003
    )
