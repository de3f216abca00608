"""Tests for circulant MinHash, spot signatures and clustering against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyfit.llm import joins, linking
from tallyfit.llm.components import connected_components
from tallyfit.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyfit.llm.queries import near_duplicates
from tallyfit.llm.spot_signatures import (
    SpotSigs,
    pruned_jaccard,
    find_similar_fingerprint_groups,
    with_fingerprints,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_corpus,
    cluster_by_pairwise_similarity,
    create_edge_case_corpus,
    generate_text,
    find_connected_components,
    compute_spot_signatures,
    read_texts_by_id,
    generate_words,
)


def build_shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def compute_expected_groups(sets, threshold_percent=80):
    components = cluster_by_pairwise_similarity(sets, threshold_percent)
    return [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def build_duplicate_heavy_corpus():
    """Build many exact and near duplicates, a chain of edits, and texts sharing only a long prefix."""
    rng = random.Random(1)

    def apply_random_edits(words, num_edits):
        edited_words = list(words)
        for position in rng.sample(range(len(edited_words)), num_edits):
            edited_words[position] = f"edit{rng.randrange(10**9)}"
        return edited_words

    texts = [generate_words(1, 120)] * 40 + [
        apply_random_edits(generate_words(1, 120), rng.randint(1, 4))
        for _ in range(120)
    ]
    texts += [apply_random_edits(generate_words(2, 100), 2) for _ in range(80)]
    for seed in range(100, 180):
        texts.append(generate_words(3, 80) + generate_words(seed, rng.randint(5, 40)))
        texts += [apply_random_edits(texts[-1], 1)] * (seed % 5 == 0)
    texts.append(generate_words(4, 100))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2))
    return dict(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


def test_connected_components_on_chains_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((i, i + 1) for i in range(300, 500))]
    edges += [(rng.randrange(600, 1600), rng.randrange(600, 1600)) for _ in range(600)]
    expected = {
        node: root
        for node, root in find_connected_components(range(1600), edges).items()
        if node != root
    }
    components_df = connected_components(
        create_local_dataframe(spark, "node bigint, parent bigint", edges)
    )
    assert_rows_equal(components_df, expected.items())


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(shingle_words=1, bands=128, rows_per_band=8)
    texts = [
        " ".join(map(str, range(start, start + 3000))) for start in (0, 333, 1000, 3000)
    ]
    shingle_sets = minhash.shingle_sets(pa.array(texts))
    signatures = minhash.signatures(shingle_sets, minhash.shifted_permutation())
    assert (
        np.abs((signatures == signatures[0]).mean(axis=1) - [1, 0.8, 0.5, 0]).max()
        < 0.05
    )


def test_near_duplicates_query_matches_all_pairs_reference(spark, sample_dir):
    shingle_sets = {
        doc_id: build_shingles(text, 4)
        for doc_id, text in read_texts_by_id(sample_dir).items()
    }
    assert_rows_equal(
        near_duplicates(spark, sample_dir), compute_expected_groups(shingle_sets)
    )


@pytest.mark.parametrize("block_sets", [512, 8])
def test_skewed_buckets_do_not_miss_matches(spark, monkeypatch, block_sets):
    monkeypatch.setattr(linking, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", block_sets)
    texts = build_duplicate_heavy_corpus()
    expected = compute_expected_groups(
        {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    )
    assert_rows_equal(
        find_near_duplicate_groups(create_corpus(spark, texts.items())), expected
    )


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    tokens = [f"w{i}" for i in range(200)]
    texts = [
        tokens[:100],
        tokens[:80],
        tokens[100:],
        tokens[100:179],
        ["É"],
        ["é"],
        ["A"],
    ]
    documents_df = create_corpus(spark, enumerate([*map(" ".join, texts), "\ta\x0b"]))
    groups_df = find_near_duplicate_groups(
        documents_df, CirculantMinHash(shingle_words=1)
    ).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_minhash_handles_edge_cases_and_empty_input(spark):
    documents_df = create_edge_case_corpus(spark)
    expected = [
        (
            doc_id,
            len(build_shingles(text)),
            5 if doc_id == 2**62 else doc_id,
            doc_id != 2**62,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(find_near_duplicate_groups(documents_df), expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and set(
        deduplicated_df.collect()
    ) <= set(documents_df.collect())
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([1, 2, 3, 4, 5, 6, None, None, 8, 9, -(2**63)]),
    )
    assert drop_near_duplicates(documents_df.limit(0)).collect() == []


@pytest.mark.parametrize("length, distance", [(3, 1), (2, 2)])
def test_pruned_jaccard_matches_spot_signature_reference(spark, length, distance):
    pairs = [
        (
            generate_text(1, 200),
            generate_text(1, 100) + ". " + generate_text(seed, 20 * seed),
        )
        for seed in range(9)
    ]
    pairs += [
        ("", ""),
        ("?", "!"),
        ("The", "the."),
        ("no anchor here at all", "no anchor here at"),
    ]
    pairs_df = create_local_dataframe(spark, "one string, other string", pairs)
    spot_sigs = SpotSigs(chain_length=length, spot_distance=distance)
    fingerprints_df = with_fingerprints(pairs_df, {"a": "one", "b": "other"}, spot_sigs)
    a, b = col("a"), col("b")
    expected = []
    for pair in pairs:
        smaller, larger = sorted(
            (compute_spot_signatures(text, length, distance) for text in pair), key=len
        )
        similarity = len(smaller & larger) / len(smaller | larger)
        expected.append(
            (
                *pair,
                similarity,
                similarity if len(smaller) / len(larger) >= 0.7 else None,
            )
        )
    similarity_df = fingerprints_df.select(
        "one", "other", pruned_jaccard(a, b), pruned_jaccard(a, b, 0.7)
    )
    assert_rows_equal(similarity_df, expected)


def test_fingerprint_ignores_navigation_boilerplate():
    article = f"The {generate_text(1)} quiet final words."
    article_with_boilerplate = f"Home | News | Login\n{article}\nImprint"
    signature_sets = SpotSigs().signature_sets(
        pa.array([article, article_with_boilerplate])
    )
    assert signature_sets[0] == signature_sets[1]


@pytest.mark.parametrize("items, others", [(160, 1), (40, 500), (10, 15)])
def test_long_span_without_anchors_keeps_signatures_next_to_prose(items, others):
    listing = " ".join(f"item{i}" for i in range(items))
    texts = [
        listing,
        f"{listing} the end {generate_text(1, others)}",
        f"{generate_text(1, others)} the {listing}",
    ]
    standalone_sigs, leading_sigs, trailing_sigs = map(
        set, SpotSigs().signature_sets(pa.array(texts)).to_pylist()
    )
    assert (
        len(standalone_sigs & leading_sigs) == items - 3
        and standalone_sigs < trailing_sigs
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_length_partitioning_does_not_miss_matches(spark, percent):
    texts = build_duplicate_heavy_corpus() | {
        i: generate_text(7, 20 + 11 * i) for i in range(-30, 30, 7)
    }
    signature_sets = {
        doc_id: compute_spot_signatures(text) for doc_id, text in texts.items()
    }
    groups_df = find_similar_fingerprint_groups(
        create_corpus(spark, texts.items()), percent / 100
    )
    assert_rows_equal(groups_df, compute_expected_groups(signature_sets, percent))


def test_fingerprints_handle_edge_cases_and_empty_input(spark):
    documents_df = create_edge_case_corpus(spark)
    result_df = with_fingerprints(documents_df)
    assert_rows_preserved(result_df, documents_df)
    pairs = {(row.text or "", tuple(row.fingerprint)) for row in result_df.collect()}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(
        len(fingerprint) == len(compute_spot_signatures(text))
        for text, fingerprint in pairs
    )
    duplicates_df = find_similar_fingerprint_groups(documents_df).filter("NOT kept")
    assert_rows_equal(
        duplicates_df.select("doc_id", "component_id"), [(2, 1), (2**62, 5)]
    )
    assert find_similar_fingerprint_groups(documents_df.limit(0)).collect() == []
