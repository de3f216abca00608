"""Tests for checkpointing and resuming pipeline stages."""

import pytest

from tallyfit.llm.stages import compute_files_digest, run_stages
from tests.llm.corpora import create_corpus


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def summarize_results(results):
    return [(result.name, result.rows, result.is_reused) for result in results]


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    docs = create_corpus(spark, [(i, "text") for i in range(10)])
    checkpoint_dir = str(tmp_path)
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0"))
    small_stage = ("small", make_filter_stage("doc_id < 5"))
    failing_stage = (
        "small",
        make_filter_stage("assert_true(doc_id < 8, 'stopped halfway') IS NULL"),
    )
    with pytest.raises(Exception, match="stopped halfway"):
        run_stages([even_stage, failing_stage], docs, "", checkpoint_dir, "monday")

    resumed_run = run_stages(
        [even_stage, small_stage], docs, "", checkpoint_dir, "monday"
    )
    assert summarize_results(resumed_run) == [("even", 5, True), ("small", 3, False)]
    assert sorted(
        row.doc_id for row in spark.read.parquet(resumed_run[-1].path).collect()
    ) == [0, 2, 4]

    renamed_run = run_stages(
        [("odd", make_filter_stage("doc_id % 2 = 1")), small_stage],
        docs,
        "",
        checkpoint_dir,
        "monday",
    )
    assert summarize_results(renamed_run) == [("odd", 5, False), ("small", 2, False)]
    empty_run = run_stages(
        [even_stage, small_stage], docs.limit(0), "", checkpoint_dir, "tuesday"
    )
    assert summarize_results(empty_run) == [("even", 0, False), ("small", 0, False)]
    assert spark.read.parquet(resumed_run[-1].path).count() == 3


def test_digest_changes_only_when_table_files_change(spark, tmp_path):
    docs = create_corpus(spark, [(1, "text")])
    table_path = f"{tmp_path}/table"
    docs.write.parquet(table_path)
    original_digest = compute_files_digest(spark, [table_path])
    assert compute_files_digest(spark, [table_path]) == original_digest
    docs.write.parquet(table_path, mode="append")
    assert compute_files_digest(spark, [table_path]) != original_digest
