"""Tests for shuffling rows into shards with a Feistel permutation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyfit.llm.queries import shuffled_shards
from tallyfit.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tallyfit.session import session_options
from tests.llm.corpora import (
    assert_rows_preserved,
    assert_no_python_udfs,
    create_edge_case_corpus,
    read_texts_by_id,
)


def assert_round_robin_sharding(rows, num_shards):
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [
        divmod(position, num_shards) for position in range(len(rows))
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 101, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_supports_sizes_beyond_32_bits(spark):
    permutation = FeistelPermutation(10**12 + 39)
    ids_df = spark.range(permutation.size - 2000, permutation.size)
    permuted_df = ids_df.withColumn("position", permutation.forward(col("id")))
    rows = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    ).collect()
    assert all(
        row.back == row.id and 0 <= row.position < permutation.size for row in rows
    )


def test_shuffled_shards_query_produces_forty_shards(spark, sample_dir):
    result = shuffled_shards(spark, sample_dir)
    texts = read_texts_by_id(sample_dir)
    assert_no_python_udfs(result)
    rows = result.collect()
    assert_round_robin_sharding(rows, 40)
    assert sorted((*row[:4], row.grown_shard, row.row_number) for row in rows) == [
        (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
            None,
            row_number,
        )
        for row_number, (doc_id, text) in enumerate(sorted(texts.items()))
    ]


def test_shuffle_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).selectExpr("md5(string(id)) AS doc_id")
    seed_1_rows = sorted(assign_shards(df, 7, seed=1).collect())
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(assign_shards(df.repartition(5), 7, seed=1).collect()) == seed_1_rows
        )
    seed_2_rows = sorted(assign_shards(df, 7, seed=2).collect())
    orderings = [
        range(3000),
        [row.slot for row in seed_1_rows],
        [row.slot for row in seed_2_rows],
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.06


def test_spreads_hot_keys_across_partitions_and_preserves_order(spark):
    df = spark.range(6000).selectExpr("array(null, 3001, id)[id % 3] AS doc_id", "id")
    assigned_rows = (
        assign_shards(df, 5).withColumn("task", spark_partition_id()).collect()
    )
    keys = [
        row.doc_id or -1
        for row in sorted(assigned_rows, key=lambda row: row.row_number)
    ]
    assert (
        keys == sorted(keys)
        and max(Counter(row.task for row in assigned_rows).values()) < 1400
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert set(assign_shards(df, 5).collect()) == {
            row[:-1] for row in assigned_rows
        }


def test_recovers_row_number_from_shard_and_slot(spark):
    assigned_df = assign_shards(spark.range(500).toDF("doc_id"), 9, seed=3)
    row_number = row_number_at(col("shard"), col("slot"), 500, 9, seed=3)
    assert assigned_df.filter(row_number == col("doc_id")).count() == 500


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 4), str(tmp_path / "shards")
    )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_corpus(spark).withColumns(
        {"shard": lit("old"), "slot": lit("old")}
    )
    result = assign_shards(documents, 4)
    assert_rows_preserved(result, documents, changed=("shard", "slot"))
    assert_round_robin_sharding(result.collect(), 4)
    assert set(assign_shards(documents.repartition(3), 4).collect()) == set(
        result.collect()
    )
    assert assign_shards(documents.limit(0), 4).collect() == []
