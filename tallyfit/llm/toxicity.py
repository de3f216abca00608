"""A toxicity classifier that uses counterfactual logit pairing to reduce identity term bias.

Toxic training examples often name the groups they target, so a standard classifier learns to flag
any mention of those groups. To counter this, each labelled text containing an identity term is
paired with counterfactuals that replace the term with another from the same category, and training
penalises the squared logit difference (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019).

The model is a logistic regression on binary word and stem features. Its weights are sparse and
non-negative, so padding an insult with benign text cannot lower its score.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log, try_divide

from tallyfit.llm.batches import make_arrow_udf, map_arrow_slices
from tallyfit.llm.expressions import column, sanitize_text
from tallyfit.llm.joins import bounded_sample, broadcast_if_small
from tallyfit.llm.paired_logistic import PairedLogisticObjective, fit_paired_logistic
from tallyfit.llm.words import TokenizedTexts, hash_strings, tokenize_alphanumeric
from tallyfit.sources.tables import materialize

# Neutral identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("black", "brown", "white"),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
STEM_LENGTHS = (3, 4, 5, 6, 7)
MULTI_OCCURRENCE_SUFFIX = "+"
# A feature independent of the label reaches this G statistic with probability about 1 in 2,000.
MIN_G_STATISTIC = 12


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is the intercept plus the weights of the features in a text.

    A feature is a lowercase word, a stem such as ``idio*``, or ``idio*+`` for two or more
    distinct words with that stem.
    """

    intercept: float
    weights: Mapping[str, float]

    def transform(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1 that depends only on the text.

        Null and empty texts are scored as having no features, and long texts are scored in full.
        Duplicate rows are preserved. Other columns pass through unchanged, including nulls; an
        existing ``score`` column is overwritten. Empty input returns an empty DataFrame.
        """
        return documents.withColumn("score", self._score(text_col))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.filter(self._score(text_col) < threshold)

    def to_json(self) -> str:
        """Serialize the model to human-readable JSON."""
        return json.dumps(asdict(self), ensure_ascii=False, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def _score(self, text_col: str) -> Column:
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()), float)
        intercept = self.intercept

        def score(texts: pa.Array) -> pa.Array:
            row_ids, feature_ids = _find_present_features(
                tokenize_alphanumeric(texts), features
            )
            logits = intercept + np.bincount(row_ids, weights[feature_ids], len(texts))
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return make_arrow_udf(lambda: score, "double")(sanitize_text(text_col))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel` on at most ``max_rows`` labelled rows, sampled by id.

    Words and stems are counted on the cluster, and the ``max_features`` most strongly associated
    with the label are selected. Each row and each of its ``counterfactuals`` is encoded as one bit
    per feature, so these three settings bound the solver's input regardless of corpus size.
    """

    max_rows: int = 50_000
    max_features: int = 2048
    counterfactuals: int = 3
    objective: PairedLogisticObjective = PairedLogisticObjective()
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents whose id has a label of 0 or 1 in ``labels``.

        Identical texts are deduplicated and their labels averaged. If no feature separates the
        classes, for example when one class is missing, the model has no weights and flags nothing.
        """
        labels_df = labels.select(
            column(id_col), column(label_col).cast("double")
        ).toDF("id", "label")
        labels_df = labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        sampled_df = materialize(
            bounded_sample(labels_df, col("id"), self.max_rows), "labels"
        )
        texts_df = documents.select(
            column(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        by_text = texts_df.join(broadcast_if_small(sampled_df), "id").groupBy("text")
        examples_df = materialize(by_text.agg(avg("label").alias("label")), "examples")

        if not len(features := self._select_features(examples_df)):
            return ToxicityModel(intercept=-1.0, weights={})
        schema = "text_hash bigint, label double, variants array<binary>"
        encode = partial(
            _encode_examples, features, self.identity_terms, self.counterfactuals
        )
        encoded = map_arrow_slices(examples_df, lambda: encode, schema)
        # Enforce max_rows again, since one id can join to multiple texts.
        encoded = encoded.orderBy("text_hash").limit(self.max_rows).toArrow()
        variants = encoded["variants"].combine_chunks()
        intercept, weights = fit_paired_logistic(
            variants.flatten().to_pylist(),
            variants.value_lengths().to_numpy(),
            encoded["label"].to_numpy(),
            len(features),
            self.objective,
        )
        feature_weights = zip(features.to_pylist(), weights.tolist())
        return ToxicityModel(
            intercept,
            {feature: weight for feature, weight in feature_weights if weight},
        )

    def _select_features(self, examples_df: DataFrame) -> pa.Array:
        """Select features at least twice as frequent in toxic texts, ranked by G statistic."""
        total, total_toxic = examples_df.selectExpr(
            "count(*)", "coalesce(sum(label), 0)"
        ).first()
        if not 0 < total_toxic < total:
            return pa.array([], pa.string())
        schema = "feature string, bad double, n bigint"
        partial_counts_df = map_arrow_slices(
            examples_df, lambda: _count_features, schema
        )
        counts_df = partial_counts_df.groupBy("feature").agg(
            F.sum("bad").alias("bad"), F.sum("n").alias("n")
        )
        n_toxic, n = col("bad"), col("n")
        log_likelihood = _log_likelihood(n_toxic, n) + _log_likelihood(
            total_toxic - n_toxic, total - n
        )
        g_statistic = F.round(
            2 * (log_likelihood - _log_likelihood(lit(total_toxic), lit(total))), 6
        )
        is_overrepresented = (n_toxic >= 2) & (
            n_toxic / total_toxic >= 2 * (n - n_toxic) / (total - total_toxic)
        )
        significant_df = counts_df.filter(
            is_overrepresented & (g_statistic >= MIN_G_STATISTIC)
        )
        top_features_df = significant_df.orderBy(g_statistic.desc(), "feature").limit(
            self.max_features
        )
        return pa.array([row.feature for row in top_features_df.collect()], pa.string())


def _encode_examples(
    features: pa.Array,
    identity_terms: Sequence[Sequence[str]],
    counterfactuals: int,
    batch: pa.RecordBatch,
) -> dict:
    """Encode each example as a feature bitset, followed by the bitsets of its counterfactuals."""

    def to_bitsets(words: TokenizedTexts) -> list[bytes]:
        row_ids, feature_ids = _find_present_features(words, features)
        bits = np.zeros((len(words.sizes), math.ceil(len(features) / 8)), np.uint8)
        np.bitwise_or.at(
            bits, (row_ids, feature_ids >> 3), (1 << (feature_ids & 7)).astype(np.uint8)
        )
        return [row.tobytes() for row in bits]

    words = tokenize_alphanumeric(batch["text"])
    hashes = hash_strings(batch["text"])
    seeds = (hashes >> 32).astype(np.int64)
    swapped = swap_identity_terms(words, identity_terms, seeds, counterfactuals)
    rows = zip(to_bitsets(words), *map(to_bitsets, swapped))
    variants = [
        [original, *(bits for bits in others if bits != original)]
        for original, *others in rows
    ]
    return {
        "text_hash": hashes.view(np.int64),
        "label": batch["label"],
        "variants": pa.array(variants, pa.list_(pa.binary())),
    }


def swap_identity_terms(
    words: TokenizedTexts,
    identity_terms: Sequence[Sequence[str]],
    seeds: np.ndarray,
    times: int,
) -> Iterator[TokenizedTexts]:
    """Yield ``times`` copies of the texts with each identity term swapped within its category.

    Each text's value in ``seeds`` selects the first replacement, and subsequent copies cycle
    through the remaining terms. Yields nothing if no identity term occurs.
    """
    categories = [category for category in identity_terms if len(category) > 1]
    terms = pa.array(
        [term for category in categories for term in category], words.vocabulary.type
    )
    category_sizes = np.array(
        [len(category) for category in categories for _ in category], np.int64
    )
    positions = np.array(
        [pos for category in categories for pos in range(len(category))], np.int64
    )
    matches = _lookup_indices(words.vocabulary, terms)[words.codes]
    mentions = np.flatnonzero(matches >= 0)
    term_ids = matches[mentions]
    mention_seeds = seeds[words.owners()[mentions]]
    for i in range(times if len(mentions) else 0):
        new_positions = (
            positions[term_ids]
            + 1
            + (mention_seeds + i) % (category_sizes[term_ids] - 1)
        ) % category_sizes[term_ids]
        codes = words.codes.copy()
        codes[mentions] = (
            len(words.vocabulary) + term_ids - positions[term_ids] + new_positions
        )
        yield replace(
            words, vocabulary=pa.concat_arrays([words.vocabulary, terms]), codes=codes
        )


def _feature_columns(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length (null where a word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _deduplicate_pairs(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (row, code) pairs, dropping negative codes and flagging the repeated pairs."""
    pairs, counts = np.unique(
        (row_ids[codes >= 0] << 32) + codes[codes >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts > 1


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def _find_present_features(
    words: TokenizedTexts, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text and feature indices for the features present in each text."""
    base_features = pc.utf8_rtrim(features, MULTI_OCCURRENCE_SUFFIX).unique()
    matches = np.array(
        [
            _lookup_indices(names, base_features)
            for names in _feature_columns(words.vocabulary)
        ]
    )
    is_relevant = (matches >= 0).any(axis=0)[words.codes]
    word_row_ids, codes, _ = _deduplicate_pairs(
        words.owners()[is_relevant], words.codes[is_relevant]
    )
    row_ids, base_ids, is_repeated = _deduplicate_pairs(
        np.tile(word_row_ids, len(matches)), matches[:, codes].ravel()
    )
    single_ids = _lookup_indices(base_features, features)
    multi_ids = _lookup_indices(_add_multi_occurrence_suffix(base_features), features)
    feature_ids = np.concatenate(
        (single_ids[base_ids], multi_ids[base_ids[is_repeated]])
    )
    return (
        np.concatenate((row_ids, row_ids[is_repeated]))[feature_ids >= 0],
        feature_ids[feature_ids >= 0],
    )


def _add_multi_occurrence_suffix(stems: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        stems.cast(pa.string()), MULTI_OCCURRENCE_SUFFIX, ""
    )


def _count_features(batch: pa.RecordBatch) -> dict:
    """Compute the document frequency and label sum of each feature in a batch."""
    words = tokenize_alphanumeric(batch["text"])
    labels = batch["label"].to_numpy()
    partial_counts = []
    word_row_ids, codes, _ = _deduplicate_pairs(words.owners(), words.codes)

    def aggregate(
        names: pa.Array, row_ids: np.ndarray, feature_ids: np.ndarray
    ) -> pa.RecordBatch:
        n_toxic = np.bincount(feature_ids, labels[row_ids], len(names))
        n = np.bincount(feature_ids, None, len(names))
        columns = {
            "feature": names.cast(pa.string()),
            "bad": n_toxic.astype(float),
            "n": n,
        }
        return pa.record_batch(columns).filter(n > 0)

    for encoded in map(pc.dictionary_encode, _feature_columns(words.vocabulary)):
        row_ids, feature_ids, is_repeated = _deduplicate_pairs(
            word_row_ids, encoded.indices.fill_null(-1).to_numpy()[codes]
        )
        partial_counts.append(aggregate(encoded.dictionary, row_ids, feature_ids))
        partial_counts.append(
            aggregate(
                _add_multi_occurrence_suffix(encoded.dictionary),
                row_ids[is_repeated],
                feature_ids[is_repeated],
            )
        )
    counts = pa.concat_batches(partial_counts)
    return dict(zip(counts.column_names, counts.columns))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def log_term(count: Column) -> Column:
        return coalesce(count * log(try_divide(count, trials)), lit(0.0))

    return log_term(successes) + log_term(trials - successes)
