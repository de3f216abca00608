"""Tests for the corpus CLI commands and for the named queries on empty tables."""

import pyarrow.parquet as pq
import pytest

from tallyfit.llm import queries
from tallyfit.llm.cli import main
from tallyfit.llm.corpus import tokenizer_path
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpora import generate_text

# Each case is (command line, filter condition, expected number of matching output rows).
COMMANDS = [
    ("redact-secrets --placeholder X", "text = 'X'", 1),
    ("shard --shards 2", "shard = 0", 2),
    ("group-fingerprints", "kept", 2),
    ("score-toxicity --labels {table}", "score < 0.5", 3),
    ("remove-repeats", "text = ''", 1),
    ('mix --describe --token-share 1 --targets {{"topic":1}}', "probability = 1", 3),
    ("count-tokens --tokenizer {tokenizer}", "n_tokens > 0", 3),
    ("neighbours --queries {table} --k 1", "rank = 1", 3),
    ("drop-near-duplicates", "true", 2),
    ("encode --ranks {ranks}", "size(token_ids) > 0", 3),
]


@pytest.mark.parametrize(
    "line, condition, count", COMMANDS, ids=[line.split()[0] for line, _, _ in COMMANDS]
)
def test_command_writes_expected_output(spark, tmp_path, line, condition, count):
    # The password is a fake test value.
    texts = [generate_text(1), generate_text(1), "password=made-up-42"]
    rows = [(i, text, 0, [1.0, float(i)]) for i, text in enumerate(texts)]
    input_path = f"{tmp_path}/in"
    schema = "doc_id bigint, text string, toxic int, embedding array<float>"
    create_local_dataframe(spark, schema, rows).selectExpr(
        "*", "doc_id AS vec_id"
    ).write.parquet(input_path)
    tokenizer_file, ranks_file = map(
        tokenizer_path, (queries.COUNTING_TOKENIZER_FILE, queries.BPE_RANKS_FILE)
    )
    args = [
        arg.format(table=input_path, tokenizer=tokenizer_file, ranks=ranks_file)
        for arg in line.split()
    ]
    main([*args, "--input", input_path, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").filter(condition).count() == count


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_findings,
        queries.shuffled_shards,
        queries.toxicity_scores,
        queries.texts_without_repeats,
        queries.source_mixture,
        queries.token_counts,
        queries.nearest_embeddings,
        queries.near_duplicates,
        queries.encoding_digests,
    ],
)
def test_query_handles_empty_input(spark, sample_dir, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
