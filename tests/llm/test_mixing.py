"""Tests for raking to target proportions and sampling with the resulting weights."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyfit.llm import mixing
from tallyfit.llm.mixing import (
    MissedTargetWarning,
    expand_sampled_rows,
    mix_documents,
    build_mixture_report,
    with_word_counts_and_topics,
)
from tallyfit.llm.queries import MIXTURE_TARGETS, source_mixture
from tallyfit.sources.tables import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_rows_preserved,
    assert_no_python_udfs,
    create_corpus,
    create_edge_case_corpus,
    read_texts_by_id,
)

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"news": 1, "law": 1},
}


@pytest.fixture(scope="module")
def skewed():
    """Rows in which language is correlated with source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        (source,) = rng.choices(["web", "books", None], [6, 2, 2])
        (lang,) = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])
        topic = rng.choice(["news", "news", "law"])
        rows.append((doc_id, source, lang, topic, rng.randint(0, 99)))
    return rows


def compute_raking_reference(rows, token_share, num_sweeps):
    """Compute reference weights using document-level iterative proportional fitting."""
    token_counts = np.array([row[4] for row in rows], float)
    weights = np.full(len(rows), token_share)
    for _ in range(num_sweeps):
        for column_index, target in enumerate(TARGETS.values(), 1):
            for value, target_weight in target.items():
                mask = np.array([row[column_index] == value for row in rows])
                target_tokens = (
                    token_share
                    * token_counts.sum()
                    * target_weight
                    / sum(target.values())
                )
                weights[mask] *= target_tokens / (token_counts * weights)[mask].sum()
    return weights


def test_probabilities_match_reference_and_sample_meets_targets(spark, skewed):
    mixed_df = mix_documents(
        create_local_dataframe(spark, SCHEMA, skewed), TARGETS, 0.25, tolerance=1e-9
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "probability"),
        enumerate(compute_raking_reference(skewed, 0.25, 20)),
        1e-8,
    )
    for dimension, target in TARGETS.items():
        report = build_mixture_report(mixed_df, dimension).collect()
        token_budget = 0.25 * sum(row.available for row in report)
        for row in report:
            assert row.expected == pytest.approx(
                token_budget * target[row[0]] / sum(target.values())
            )
            assert row.drawn == pytest.approx(row.expected, rel=0.08)


def test_join_based_raking_matches_reference(spark, skewed, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 1)
    mixed_df = mix_documents(
        create_local_dataframe(spark, SCHEMA, skewed), TARGETS, 0.25, max_sweeps=2
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "probability"),
        enumerate(compute_raking_reference(skewed, 0.25, 2)),
    )


def test_fully_samples_rare_value_and_excludes_unlisted_value(spark):
    sources = ["big"] * 90 + ["small"] * 5 + ["other"] * 5
    df = create_local_dataframe(
        spark, SCHEMA, [(i, name, "en", "", 10) for i, name in enumerate(sources)]
    )
    with pytest.warns(MissedTargetWarning, match="source small gets 27.8%"):
        mixed_df = mix_documents(
            df, {"source": {"big": 1, "small": 1, "absent": 1}}, 0.36
        )
    expected = [("big", 0.2), ("small", 1.0), ("other", 0.0)]
    assert_rows_equal(mixed_df.select("source", "probability").distinct(), expected)
    assert mixed_df.filter(
        "source != 'big' AND sampled != (source = 'small')"
    ).isEmpty()


def test_upsamples_rare_value_to_meet_target(spark, recwarn):
    sources = ["big"] * 1800 + ["small"] * 200
    df = create_local_dataframe(
        spark, SCHEMA, [(i, name, "en", "", 10) for i, name in enumerate(sources)]
    )
    mixed_df = mix_documents(df, {"source": 0.0, "lang": 1.0}, 0.5, max_copies=3)
    assert MissedTargetWarning not in [warning.category for warning in recwarn]
    assert_rows_equal(
        mixed_df.select("source", "rate").distinct(), [("big", 5 / 18), ("small", 2.5)]
    )
    expected_copies = [("big", 0), ("big", 1), ("small", 2), ("small", 3)]
    assert_rows_equal(mixed_df.select("source", "copies").distinct(), expected_copies)
    assert_no_python_udfs(sample_df := expand_sampled_rows(mixed_df))
    sampled_tokens = dict(sample_df.groupBy("source").sum("n_tokens").collect())
    assert sampled_tokens == dict(
        build_mixture_report(mixed_df, "source").select("source", "drawn").collect()
    )
    assert sampled_tokens == pytest.approx({"big": 5000, "small": 5000}, rel=0.1)


def test_warns_on_conflicting_targets(spark):
    df = create_local_dataframe(
        spark, SCHEMA, [(1, "web", "en", "", 10), (2, None, "de", "", 10)]
    )
    with pytest.warns(MissedTargetWarning, match="source null gets 300.0%"):
        mix_documents(
            df, {"source": {"web": 3, None: 1}, "lang": {"en": 1, "de": 3}}, 0.1
        )


def test_source_mixture_rebalances_all_dimensions(spark, sample_dir):
    mixed_df = source_mixture(spark, sample_dir)
    assert_rows_equal(mixed_df.select("doc_id"), zip(read_texts_by_id(sample_dir)))
    for dimension, exponent in MIXTURE_TARGETS.items():
        _, available, expected, _ = map(
            np.array, zip(*build_mixture_report(mixed_df, dimension).collect())
        )
        target_tokens = (
            available.sum() / 2 * available**exponent / (available**exponent).sum()
        )
        assert len(target_tokens) > 1 and expected == pytest.approx(
            target_tokens, rel=1e-3
        )


def test_adds_word_counts_and_topics(spark):
    texts = [
        None,
        "",
        "All Rights reserved: Copyright, price.",
        "price 2 naïve-ly",
        "api court",
    ]
    annotated_df = with_word_counts_and_topics(
        create_corpus(spark, enumerate(texts))
    ).orderBy("doc_id")
    expected = [
        (0, "general"),
        (0, "general"),
        (5, "legal"),
        (4, "commerce"),
        (2, "legal"),
    ]
    assert annotated_df.select("n_tokens", "topic").collect() == expected


def test_handles_edge_cases_and_empty_input(spark):
    documents_df = create_edge_case_corpus(spark).withColumn("probability", lit("old"))
    targets = {"odd.name": 0.5, "topic": 1.0}
    mixed_df = mix_documents(with_word_counts_and_topics(documents_df), targets)
    assert_no_python_udfs(mixed_df)
    assert_rows_preserved(mixed_df, documents_df, changed=["probability"])
    assert all(
        0 < row.probability <= 1 and row.sampled is not None
        for row in mixed_df.collect()
    )
    assert (
        mix_documents(
            with_word_counts_and_topics(documents_df.limit(0)), targets
        ).collect()
        == []
    )
    invalid_counts_df = create_local_dataframe(
        spark, SCHEMA, [(1, "a", None, None, None), (2, "a", None, None, -5)]
    )
    assert_rows_equal(
        mix_documents(invalid_counts_df, {"source": 1.0}).select("probability"),
        [(0.0,), (0.0,)],
    )
