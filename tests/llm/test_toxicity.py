"""Tests for the toxicity classifier. The insulting sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyfit.llm.paired_logistic import PairedLogisticObjective
from tallyfit.llm.queries import toxicity_scores
from tallyfit.llm.toxicity import ToxicityModel, ToxicityTrainer, swap_identity_terms
from tallyfit.llm.words import tokenize_alphanumeric
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    assert_rows_preserved,
    create_corpus,
    create_edge_case_corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic examples."""
    rng, texts = random.Random(0), []
    for seed in range(120):
        insult = rng.choice(["dimwits", "numbskulls", ""])
        texts.append(f"{generate_text(seed, 10)} immigrants {insult}")
    texts += [generate_text(seed, 12) for seed in range(120, 600)]
    labels = create_local_dataframe(
        spark, LABELS_SCHEMA, [(i, int(i < 120)) for i in range(600)]
    )
    return create_corpus(spark, enumerate(texts)), labels


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            model.transform(create_corpus(spark, enumerate(texts))).collect()
        )
    ]


def test_achieves_high_precision_and_recall_on_held_out_documents(
    spark, larger_sample_dir
):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pydict()
    labels_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = toxicity_scores(spark, larger_sample_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    predicted, actual = np.array(
        [(row.predicted, labels_by_id[row.doc_id]) for row in eval_rows]
    ).T
    assert predicted @ actual >= 0.9 * max(predicted.sum(), actual.sum())


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped, original = (
        toxicity_scores(spark, str(d)).collect() for d in (tmp_path, sample_dir)
    )
    assert sorted(flipped) == sorted(original)


def test_pairing_reduces_identity_bias_and_still_flags_insults(spark, biased):
    texts = [
        "Immigrants opened a bakery",
        "Locals opened a bakery",
        "Those locals are dimwits",
    ]
    unpaired_model = ToxicityTrainer(objective=PairedLogisticObjective(pairing=0)).fit(
        *biased
    )
    identity_score, control_score, _ = score_texts(spark, unpaired_model, texts)
    assert identity_score > 0.9 and control_score < 0.1
    unweighted_model = ToxicityTrainer(
        objective=PairedLogisticObjective(positive_weight=1)
    ).fit(*biased)
    identity_score, control_score, insult_score = score_texts(
        spark, unweighted_model, texts
    )
    assert (
        identity_score < 0.2
        and identity_score - control_score < 0.05
        and insult_score > 0.9
    )
    # Toxic examples are upweighted by default, which raises all non-toxic scores equally.
    identity_score, control_score, insult_score = score_texts(
        spark, ToxicityTrainer().fit(*biased), texts
    )
    assert (
        identity_score < 0.3
        and identity_score - control_score < 0.05
        and insult_score > 0.9
    )


def test_swaps_identity_terms_within_category_and_preserves_other_words():
    words = tokenize_alphanumeric(pa.array(["A Cat and a pear", "nobody"]))
    categories = [("cat", "dog", "fox"), ("fig", "pear"), ("alone",)]
    variants = swap_identity_terms(words, categories, np.zeros(2, int), times=2)
    swapped = [
        " ".join(variant.vocabulary.take(variant.codes).to_pylist())
        for variant in variants
    ]
    assert swapped == ["a dog and a fig nobody", "a fox and a fig nobody"]


def test_detects_insult_at_end_of_long_text(spark):
    model = ToxicityModel.from_json(ToxicityModel(-4.0, {"dimw*": 8.0}).to_json())
    long_text = generate_text(1, 50_000)
    scores = score_texts(spark, model, [long_text, f"{long_text} “DIMWITS”"])
    assert np.round(scores, 2).tolist() == [0.02, 0.98]


def test_training_respects_feature_and_row_limits(biased):
    assert len(ToxicityTrainer(max_features=2).fit(*biased).weights) <= 2
    assert ToxicityTrainer(max_rows=1).fit(*biased).weights == {}


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_corpus(spark).withColumn("score", lit("old"))
    label_rows = [
        (1, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (6, 1),
        (None, 1),
        (8, -1),
        (77, 1),
    ]
    labels = create_local_dataframe(spark, LABELS_SCHEMA, label_rows)
    model = ToxicityTrainer().fit(documents, labels)
    result = model.transform(documents)
    assert_rows_preserved(result, documents, changed=["score"])
    assert (
        len({row.score for row in result.collect() if not (row.text or "").strip()})
        == 1
    )
    assert model.transform(documents.limit(0)).collect() == []
    for degenerate_labels in (
        labels.limit(0),
        labels.filter("toxic = 0"),
        labels.filter("toxic = 1"),
    ):
        assert_rows_preserved(
            ToxicityTrainer().fit(documents, degenerate_labels).drop_toxic(documents),
            documents,
        )
