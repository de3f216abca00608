"""Tests for tokenization, TF-IDF, train/test splits, word vectors and text classifiers."""

import math
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from tallyfit.functions.splits import split_by_key
from tallyfit.jobs.classification import load_label_models
from tallyfit.ml.multilabel import MultiLabelLogistic
from tallyfit.ml.skip_gram import SkipGram, WordVectorModel
from tallyfit.ml.text_classifiers import (
    evaluate_featurizers,
    build_tfidf_featurizer,
    train_classifiers,
)
from tallyfit.operators import dictionary, word_vectors
from tallyfit.operators.arrow_tasks import to_list_array
from tallyfit.operators.labels import get_label_columns, unpivot_labels
from tallyfit.operators.splits import with_exact_split
from tallyfit.operators.text import explode_sparse_vector, tokenize, with_term_counts
from tallyfit.session import session_options
from tallyfit.sources.tables import SCHEMAS, create_local_dataframe, read_table
from tests.comparing import assert_rows_equal, get_physical_plan

TOPIC_VOCABULARIES = [
    [f"{topic}{i}" for i in range(12)] for topic in ("fruit", "metal", "river")
]


def tokenize_texts(spark, texts):
    return tokenize(
        create_local_dataframe(spark, "id int, comment_text string", enumerate(texts))
    )


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def topical(spark):
    """Return tokenized documents, each sampled from a single topic's vocabulary."""
    rng = np.random.default_rng(1)
    return tokenize_texts(
        spark,
        [" ".join(rng.choice(TOPIC_VOCABULARIES[i % 3], 30)) for i in range(3000)],
    )


@pytest.fixture
def comments(spark, odd_dir):
    return read_table(spark, odd_dir, "forum_comments")


def test_only_trailing_empty_tokens_are_dropped(spark):
    cases = {
        "A  b\tC,\n": ["a", "", "b", "c,"],
        " a": ["", "a"],
        "a\r\nb": ["a", "", "b"],
        "a\N{NO-BREAK SPACE}b": ["a\N{NO-BREAK SPACE}b"],
        "ΟΔΟΣ İ": ["οδος", "i̇"],
        "": [""],
        None: [""],
        "  ": [],
    }
    assert_rows_equal(tokenize_texts(spark, cases), enumerate(cases.values()))


def test_terms_hash_to_expected_buckets(spark):
    buckets = {"the": 17, "spark": 286, "": 372, "été": 461, "a": 467, "word": 519}
    counts_df = with_term_counts(tokenize_texts(spark, buckets), 1000, "counts")
    assert_rows_equal(
        explode_sparse_vector(counts_df, "counts", "id").drop("value"),
        enumerate(buckets.values()),
    )


def test_tfidf_matches_hand_computed_weights(spark):
    documents_df = tokenize_texts(spark, ["The spark spark", "the word", "the a word"])
    tfidf_df = build_tfidf_featurizer(1000).fit(documents_df).transform(documents_df)
    rare_idf = math.log(2)
    common_idf = math.log(4 / 3)
    expected = [
        (0, 286, 2 * rare_idf),
        (1, 519, common_idf),
        (2, 467, rare_idf),
        (2, 519, common_idf),
    ]
    zero_idf_rows = [(i, 17, 0.0) for i in range(3)]
    assert_rows_equal(
        explode_sparse_vector(tfidf_df, "features", "id"), expected + zero_idf_rows
    )


def test_exact_split_depends_on_seed_not_partitioning(comments):
    def collect_test_rows(df, seed):
        return set(with_exact_split(df, "id", seed).filter("split = 'test'").collect())

    shuffled_df = comments.orderBy(desc("comment_text")).repartition(7)
    assert (
        collect_test_rows(comments, 1)
        == collect_test_rows(shuffled_df, 1)
        != collect_test_rows(comments, 2)
    )


@pytest.mark.parametrize(
    ("rows", "share", "tests"), [(1, 0.25, 1), (5, 0.25, 2), (100, 0.07, 7)]
)
def test_exact_split_rounds_test_size_up(spark, rows, share, tests):
    split_df = with_exact_split(spark.range(rows), "id", test_share=share)
    assert split_df.filter("split = 'test'").count() == tests


@pytest.mark.parametrize("shards", [1, 4, 8])
def test_same_topic_words_have_similar_vectors(topical, shards):
    vector_rows = sorted(
        SkipGram(vectorSize=20, numShards=shards).fit(topical).vectors.collect()
    )
    vectors = np.array([row.embedding for row in vector_rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    same_topic = np.kron(np.eye(3), np.ones((12, 12))).astype(bool)
    cosines = vectors @ vectors.T
    assert sum(row.train_count for row in vector_rows) == 90_000
    assert cosines[same_topic].min() > cosines[~same_topic].max() + 0.3


def test_skip_gram_does_not_diverge_on_repeated_phrase(spark):
    vectors_df = (
        SkipGram()
        .fit(tokenize_texts(spark, ["buy now " * 50_000, "ha " * 50_000]))
        .vectors
    )
    assert all(0 < np.linalg.norm(row.embedding) < 20 for row in vectors_df.collect())


@pytest.mark.parametrize("text", ["alone", "echo echo echo"])
def test_single_word_vocabulary_gets_bounded_nonzero_vector(spark, text):
    (vector_row,) = SkipGram().fit(tokenize_texts(spark, [text] * 5)).vectors.collect()
    assert 0 < np.linalg.norm(vector_row.embedding) < 1


def test_joined_and_broadcast_vocabularies_train_same_vectors(topical, monkeypatch):
    monkeypatch.setattr(word_vectors, "MAX_SHARD_TOKENS", 3000)
    broadcast_rows = sorted(SkipGram(vectorSize=4).fit(topical).vectors.collect())
    monkeypatch.setattr(dictionary, "MAX_BROADCAST_BYTES", 0)
    joined_rows = sorted(SkipGram(vectorSize=4).fit(topical).vectors.collect())
    assert joined_rows == [
        (*row[:2], pytest.approx(row.embedding, abs=1e-6)) for row in broadcast_rows
    ]


def test_shard_training_peak_memory_is_close_to_vector_table_size():
    options = word_vectors.SkipGramOptions()
    words = pa.array(map(str, range(100_000)))
    deltas = to_list_array(np.zeros((len(words), 2 * options.size), np.float32))
    entries = pa.table(
        {"word": words, "train_count": np.full(len(words), 5), "move": deltas}
    )
    index = dictionary.WordIndex(entries)
    doc_offsets = np.arange(0, len(words) + 1, 50)
    shard = iter([pa.ListArray.from_arrays(doc_offsets, words)] * 2)
    num_updated, peak_bytes = measure_peak_memory(
        lambda: sum(
            map(len, word_vectors._compute_shard_deltas(options, 0, shard, index))
        )
    )
    assert num_updated == len(words) and peak_bytes < 1.3 * deltas.nbytes


@pytest.mark.parametrize("is_small", [True, False], ids=["broadcast", "joined"])
def test_large_chunk_is_streamed_in_order_in_bounded_batches(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(dictionary, "MAX_CHUNK_TASKS", 2)
    tokens_expr = "if(id < 3, NULL, array_repeat(string(id), 25)) AS tokens"
    chunk_expr = f"int(id % 3) AS {dictionary.CHUNK_COL}"
    documents_df = spark.range(36_003).selectExpr(
        tokens_expr, chunk_expr, "-id AS place"
    )
    words_df = (
        spark.range(40_000).filter("id % 3 < 2").selectExpr("string(id) AS word", "id")
    )

    def summarize(batches, index):
        ids = np.array(
            [i for _, entries in index.scan() for i in entries["id"].to_pylist()], int
        )
        batch_results = [
            (len(batch.flatten()), ids[index.known_tokens(batch)[1]])
            for batch in batches
        ]
        sizes, matched_ids = zip(*batch_results)
        columns = [[np.concatenate(matched_ids)[::25]], [sum(sizes)], [max(sizes)]]
        yield pa.record_batch(columns, ["ids", "total", "held"])

    schema = StructType.fromDDL("ids array<bigint>, total bigint, held bigint")
    vocabulary = dictionary.Dictionary(words_df, is_small=is_small)
    rows = sorted(
        vocabulary.stream_chunks(documents_df, 3, "place", summarize, schema).collect()
    )
    assert [row.ids for row in rows] == [
        [],
        [*range(36_000, 2, -3)],
        [*range(36_001, 2, -3)],
    ]
    assert all(
        row.total == 300_000 and row.held <= dictionary.TOKENS_PER_PART for row in rows
    )


def test_word_vectors_do_not_depend_on_parallelism(spark, topical, monkeypatch):
    parallel_rows = sorted(
        SkipGram(vectorSize=4).fit(topical.repartition(8)).vectors.collect()
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        serial_rows = sorted(
            SkipGram(vectorSize=4).fit(topical.coalesce(1)).vectors.collect()
        )
    assert serial_rows == [
        (*row[:2], pytest.approx(row.embedding, abs=1e-6)) for row in parallel_rows
    ]


def test_auc_with_eight_shards_is_comparable_to_single_shard(spark, larger_sample_dir):
    # The rarer labels have too few held-out positives to estimate their AUC to within 0.01.
    labels = ["hostile", "crude", "mocking", "spam"]
    labeled_df = read_table(spark, larger_sample_dir, "forum_comments", spread=True)
    featurizers = {str(shards): SkipGram(numShards=shards) for shards in (1, 8)}
    metrics_df = evaluate_featurizers(
        labeled_df.select("id", "comment_text", *labels), featurizers
    )
    aucs = {(row.variant, row.label_name): row.auc for row in metrics_df.collect()}
    assert all(
        aucs["8", label] > max(0.85, aucs["1", label] - 0.01) for label in labels
    ), aucs


def test_deltas_are_partially_aggregated_in_jvm_before_shuffle(spark):
    schema = "word string, train_count bigint, move array<float>"
    state_df = create_local_dataframe(
        spark, schema, [(w, 9, [1.0]) for w in ("rare", "frequent", "unseen")]
    )
    occurrences = np.array([1, 10**6])
    rare_delta, frequent_delta = 2.0 * word_vectors.compute_delta_weights(
        occurrences, 2 * occurrences
    )
    deltas_df = create_local_dataframe(
        spark,
        schema,
        [("rare", 9, [rare_delta]), ("frequent", 9, [frequent_delta])] * 3,
    )
    merged_df = word_vectors.sum_deltas(state_df, deltas_df, 1)
    assert re.search(
        r"Exchange hashpartitioning\(word.*\n.*partial_sum",
        get_physical_plan(merged_df),
    )
    assert "Arrow" not in get_physical_plan(merged_df)
    expected = [("rare", 7.0), ("frequent", 3.0), ("unseen", 1.0)]
    assert_rows_equal(merged_df.selectExpr("word", "move[0]"), expected, tolerance=0.05)


def test_sum_deltas_preserves_order_and_width_across_blocks(spark):
    schema = "word string, train_count bigint, move array<float>"
    width = 2 * word_vectors.COMPONENTS_PER_SUM + 3
    state_df = create_local_dataframe(
        spark, schema, [("word", 9, np.arange(2.0 * width))]
    )
    deltas_df = create_local_dataframe(
        spark, schema, [("word", 9, np.arange(1.0 * width))] * 2
    )
    (merged_row,) = word_vectors.sum_deltas(state_df, deltas_df, width).collect()
    assert merged_row.move == [3 * i for i in range(width)]


@pytest.mark.parametrize("is_small", [True, False], ids=["broadcast", "joined"])
def test_large_partition_is_processed_in_chunks(spark, monkeypatch, is_small):
    monkeypatch.setattr(dictionary, "CHUNK_TOKENS", 100_000)
    tokens_expr = "array_repeat(md5(string(id % 2)), 25) AS tokens"
    documents_df = spark.range(0, 150_000, 1, 1).selectExpr(tokens_expr)
    words_df = spark.range(1).selectExpr("md5(string(id)) AS word")

    def count_tokens(chunk, index):
        doc_indices, _ = index.known_tokens(chunk["tokens"])
        counts = np.bincount(doc_indices, minlength=len(chunk)), np.full(
            len(chunk), 25 * len(chunk)
        )
        return pa.record_batch([chunk["tokens"], *counts], ["tokens", "known", "held"])

    schema = StructType.fromDDL("tokens array<string>, known bigint, held bigint")
    counts_df = dictionary.Dictionary(words_df, is_small=is_small).map_documents(
        documents_df, count_tokens, schema
    )
    num_rows, num_known, max_chunk_tokens = counts_df.selectExpr(
        "count(*)", "sum(known)", "max(held)"
    ).first()
    assert (num_rows, num_known) == (
        150_000,
        75_000 * 25,
    ) and max_chunk_tokens < 110_000


def test_broadcast_dictionary_indexing_is_zero_copy(spark, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        dictionary, "once_per_worker", lambda _, *args: captured_args.extend(args)
    )
    columns = "string(id) AS word", "array_repeat(float(id), 100) AS embedding"
    vectors_df = spark.range(0, 1000, 1, 4).selectExpr(*columns)
    WordVectorModel(vectors_df).transform(tokenize_texts(spark, ["1 2"]))
    table, build_index = captured_args
    indexed_values = build_index(table).entries["embedding"].flatten().to_numpy()
    assert len(indexed_values) == 100_000
    assert np.shares_memory(
        indexed_values, table["embedding"].chunk(0).flatten().to_numpy()
    )


def test_embed_documents_does_not_copy_word_vectors(spark):
    words = pa.array(map(str, range(50_000)))
    embeddings = np.ones((50_000, 100), np.float32)
    index = dictionary.WordIndex(
        pa.table({"word": words, "embedding": to_list_array(embeddings)})
    )
    batch = pa.record_batch(
        {"tokens": pa.ListArray.from_arrays([0, len(words)], words)}
    )
    stub_dictionary = SimpleNamespace(map_documents=lambda df, kernel, schema: kernel)
    embed = word_vectors.embed_documents(
        tokenize_texts(spark, []), stub_dictionary, 100, [], "mean"
    )
    embedded, peak_bytes = measure_peak_memory(lambda: embed(batch, index))
    assert (
        embedded["mean"].to_pylist() == [[1.0] * 100]
        and peak_bytes < embeddings.nbytes / 2
    )


def test_saved_word_vector_model_averages_over_all_tokens(spark, tmp_path):
    vectors_df = create_local_dataframe(
        spark, SCHEMAS["word_vectors"], [("a", [4, 0]), ("b", [0, 8])]
    )
    WordVectorModel(vectors_df, vectorSize=2).save(f"{tmp_path}/model")
    embedded_df = WordVectorModel.load(f"{tmp_path}/model").transform(
        tokenize_texts(spark, ["a A b unknown", "unknown", " "])
    )
    assert [list(row.features) for row in sorted(embedded_df.collect())] == [
        [2, 2],
        [0, 0],
        [0, 0],
    ]


def test_saved_text_pipeline_predicts_each_label(comments, tmp_path):
    documents_df = tokenize(comments).filter(
        "hostile IN (0, 1) AND size(tokens) BETWEEN 8 AND 20"
    )
    classifier = MultiLabelLogistic(labelCols=["hostile", "spam"])
    stages = [*build_tfidf_featurizer(4096).getStages(), classifier]
    Pipeline(stages=stages).fit(documents_df).save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(documents_df)
    assert scored_df.filter("hostile_prediction <> hostile").isEmpty()
    assert {"spam_raw", "spam_probability", "spam_prediction"} <= set(scored_df.columns)


def test_held_out_comments_do_not_leak_into_training(comments):
    comments = comments.select("id", "comment_text", "spam")
    is_test = split_by_key("id") == "test"
    modified_df = comments.withColumns(
        {
            "comment_text": when(is_test, "something else").otherwise(
                col("comment_text")
            ),
            "spam": when(is_test, 1).otherwise(col("spam")),
        }
    )
    assert (
        train_classifiers(comments, 64).collect()
        == train_classifiers(modified_df, 64).collect()
    )


def test_label_columns_accept_any_primitive_type(spark):
    df = spark.sql(
        "SELECT 'a' AS id, true AS flag, '0' AS word, '?' AS junk, 0.5 AS half"
    )
    expected = [("flag", 1), ("word", 0), ("junk", None), ("half", None)]
    assert_rows_equal(unpivot_labels(df, get_label_columns(df.columns)), expected)


def test_supplied_label_models_load_unchanged(spark, sample_dir):
    loaded_df = load_label_models(spark, f"{sample_dir}/label_models.parquet")
    assert (
        loaded_df.collect() == read_table(spark, sample_dir, "label_models").collect()
    )


def test_label_columns_accept_reserved_names_and_special_characters(comments):
    names = ["features", "split", "a.b `c`"]
    renamed_df = comments.select(
        "id", "comment_text", *(col("spam").alias(name) for name in names)
    )
    metrics = evaluate_featurizers(
        renamed_df, {"only": build_tfidf_featurizer(512)}
    ).collect()
    assert [row.label_name for row in metrics] == names
    assert len({row.auc for row in metrics}) == 1 and metrics[0].auc > 0.8
