"""Per-stage and end-to-end tests for the corpus pipeline. Injected texts and secrets are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tallyfit.sources.storage import scratch_scope
from tallyfit.sources.tables import create_local_dataframe, materialize
from tests.llm.corpora import create_edge_case_corpus, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
INJECTED_DOCUMENTS = {
    9001: generate_text(1, 200),
    9002: generate_text(1, 200),
    9003: generate_text(1, 199),
    9004: f"{generate_text(2)} you stupid, worthless idiot and pathetic loser",
    9005: f"{generate_text(3)} password=correct-horse-42",
}


def test_each_stage_applies_its_transformation(spark, sample_dir):
    injected_rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = docs.union(create_local_dataframe(spark, SCHEMA, injected_rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        assert docs.dtypes == input_dtypes
        assert docs.filter(length("text") != col("n_chars")).isEmpty()
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    non_toxic, deduplicated, redacted, mixed = stage_outputs
    assert (
        INJECTED_DOCUMENTS.keys() & non_toxic == {9001, 9002, 9003, 9005}
        and len(non_toxic) > 800
    )
    assert (
        INJECTED_DOCUMENTS.keys() & deduplicated == {9001, 9005}
        and deduplicated.items() <= non_toxic.items()
    )
    assert (
        redacted.keys() == deduplicated.keys()
        and redacted[9005] == f"{generate_text(3)} <SECRET>"
    )
    assert len(redacted.items() & deduplicated.items()) > 0.9 * len(deduplicated)
    assert mixed.items() <= redacted.items() and 0.4 < len(mixed) / len(redacted) < 0.6
    encoded_df = corpus_pipeline.encode(spark, docs, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in mixed.items()
    }
    assert dict(encoded_df.collect()) == expected_digests


@pytest.mark.parametrize("rows, counts", [(99, [14, 11, 11]), (0, [0, 0, 0])])
def test_handles_edge_cases_and_empty_input(spark, sample_dir, rows, counts):
    extra_columns = {
        "lang": col("label"),
        "source": lit(None).cast("string"),
        "n_chars": lit(0),
    }
    docs = materialize(
        create_edge_case_corpus(spark).withColumns(extra_columns).limit(rows), "odd"
    )
    row_counts = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        row_counts.append(docs.count())
    assert row_counts[:3] == counts and row_counts[2] >= row_counts[3] == row_counts[4]


def test_direct_and_checkpointed_runs_produce_same_token_ids(
    spark, sample_dir, tmp_path
):
    with scratch_scope():
        rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(rows) > 250 and all(len(row.token_ids) == row.n_tokens for row in rows)
    for is_rerun in (False, True):
        with scratch_scope():
            results = corpus_pipeline.run_with_checkpoints(
                spark, sample_dir, str(tmp_path)
            )
        assert [result.is_reused for result in results] == [is_rerun] * 5
        assert sorted(spark.read.parquet(results[-1].path).collect()) == sorted(rows)
