"""Tests for multi-index hashing, validated against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfit.llm import neighbours
from tallyfit.llm.neighbours import (
    SUBSTRING_BITS,
    NUM_SUBSTRINGS,
    BinaryCoder,
    NeighbourIndex,
    MultiIndexHashTables,
    prune_duplicate_vectors,
)
from tallyfit.llm.queries import nearest_embeddings
from tallyfit.sources.tables import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_scores_and_recall(rows, vectors, query_ids, k):
    """Assert that scores are exact cosine similarities in descending order and recall@k is at least 0.9."""
    cosines, hits = unit(vectors) @ unit(vectors).T, 0
    np.fill_diagonal(cosines, -np.inf)
    assert len(rows) == k * len(query_ids)
    for query_id in query_ids:
        _, ranks, neighbour_ids, scores = zip(
            *sorted(row for row in rows if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            cosines[query_id, list(neighbour_ids)], abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-cosines[query_id])[:k]))
    assert hits >= 0.9 * len(rows)


@pytest.mark.parametrize("radius", [0, 11, 12, 50, 65])
def test_probe_finds_all_codes_within_hamming_radius(radius):
    codes = np.random.default_rng(0).integers(
        1 << SUBSTRING_BITS, size=(3000, NUM_SUBSTRINGS)
    )
    codes[20:40] = codes[:20] ^ 1
    tables = MultiIndexHashTables(codes)
    candidates = {
        pair for r in range(radius + 1) for pair in zip(*tables.probe(codes[:20], r))
    }
    distances = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2)
    assert set(zip(*np.nonzero(distances <= radius))) <= candidates
    assert radius > 12 or len(candidates) < 0.02 * distances.size


def test_learned_rotation_reduces_quantisation_error(monkeypatch):
    unit_vectors = unit(
        np.random.default_rng(0).normal(size=(500, 32)) * np.geomspace(1, 0.05, 32)
    )

    def mean_abs_projection(coder):
        return np.abs((unit_vectors - coder.centre) @ coder.rotation).mean()

    trained_coder = BinaryCoder.fit(unit_vectors, seed=0)
    monkeypatch.setattr(neighbours, "ROTATION_STEPS", 1)
    assert mean_abs_projection(trained_coder) > mean_abs_projection(
        BinaryCoder.fit(unit_vectors, seed=0)
    )
    assert trained_coder.rotation @ trained_coder.rotation.T == pytest.approx(
        np.eye(32), abs=1e-9
    )


def test_nearest_embeddings_query_finds_true_neighbours(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    rows = nearest_embeddings(spark, sample_dir).collect()
    assert_scores_and_recall(rows, vectors, range(0, len(vectors), 50), 5)


@pytest.mark.parametrize("width", [3, 200])
def test_searches_clustered_vectors_across_shards_and_blocks(spark, monkeypatch, width):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 100 * (width + NUM_SUBSTRINGS))
    rng = np.random.default_rng(width)
    centres = 2 + rng.normal(size=(30, width))
    vectors = centres.repeat(40, axis=0) + rng.normal(0, 0.5, (1200, width))
    df = create_local_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(df, sample_rows=300)
    queries_df = df.filter("vec_id % 8 = 0")
    assert_scores_and_recall(
        index.search(queries_df, 4).collect(), vectors, range(0, 1200, 8), 4
    )
    assert index.rows.count() == 1200 and index.recall(queries_df, 4) >= 0.9


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    duplicates = [(i, [0.1, 0.7, -0.3]) for i in range(900)]
    df = create_local_dataframe(spark, SCHEMA, [*duplicates, (-1, [1.0] * 3)])
    result = NeighbourIndex.build(df).search(df.filter("vec_id IN (-1, 1)"), 2)
    assert_rows_equal(
        result.drop("score"), [(-1, 1, 0), (-1, 2, 1), (1, 1, 0), (1, 2, 2)]
    )


def test_multi_round_exact_search_preserves_neighbours_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SHARDS", 1)
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 6 * (4 + NUM_SUBSTRINGS))
    vectors = np.tile(np.random.default_rng(0).normal(size=(6, 4)), (10, 1))
    df = create_local_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    index, expected = NeighbourIndex.build(df), []
    for query_id in (0, 31, 59):
        order = np.argsort(
            -(unit(vectors) @ unit(vectors)[query_id]).round(9), kind="stable"
        )
        nearest = order[order != query_id][:12].tolist()
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(nearest, 1)
        ]
    assert_rows_equal(
        index.exact_search(df.filter("vec_id IN (0, 31, 59)"), 12).drop("score"),
        expected,
    )


def test_prune_duplicate_vectors_keeps_smallest_ids():
    table = pa.table(
        {"id": [9, 3, 7, 1, 5, 8], "vector": [[1.0, 2.0]] * 5 + [[2.0, 1.0]]}
    )
    assert sorted(prune_duplicate_vectors(table, 2)["id"].to_pylist()) == [1, 3, 5, 8]


def test_handles_edge_cases_and_empty_input(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = create_local_dataframe(
        spark,
        SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
    )
    df = with_conflicting_columns(df)
    cos_45 = math.sqrt(0.5)
    index = NeighbourIndex.build(df)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1.0),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
    ]
    assert_rows_equal(
        index.search(df, 5), [*expected, (3, 1, 2, -cos_45), (3, 2, 1, -1.0)]
    )
    assert index.search(df.limit(0), 5).collect() == []
    assert NeighbourIndex.build(df.limit(0)).search(df, 5).collect() == []


@pytest.mark.parametrize("count", [60, 0])
def test_save_and_load_preserve_search_results(spark, tmp_path, count):
    vectors = np.random.default_rng(0).normal(size=(count, 8)).tolist()
    df = create_local_dataframe(
        spark, "item bigint, place array<double>", enumerate(vectors)
    )
    index = NeighbourIndex.build(df, "item", "place")
    path = f"{tmp_path}/index"
    index.save(path)
    actual = sorted(NeighbourIndex.load(spark, path).search(df, 3).collect())
    assert len(actual) == 3 * count and actual == sorted(index.search(df, 3).collect())
