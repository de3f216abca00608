"""Train skip-gram word vectors, and embed documents as the mean of their word vectors.

Spark ML's ``Word2Vec`` collects the vocabulary and all vectors to the driver and broadcasts them,
and by default trains in one task. Here both remain DataFrames. Documents are hash-partitioned into
phases, and each phase into shards. The shards train in parallel with negative sampling (Mikolov et
al., 2013), their deltas are summed per word, and the next phase starts from the result. The vectors
depend only on the documents and the options, not on the cluster or the input partitioning.
"""

import functools
import hashlib
import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from tallyfit.functions.columns import quoted
from tallyfit.functions.vectors import is_valid_vector
from tallyfit.operators.arrow_tasks import (
    to_list_array,
    to_matrix,
    map_batches,
    sum_arrays,
)
from tallyfit.operators.dictionary import (
    CHUNK_COL,
    Dictionary,
    WordIndex,
    fits_broadcast,
    token_counts,
)
from tallyfit.operators.text import TOKENS, explode_tokens
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import materialize, write_table

# For a large corpus, shard and phase counts grow by the same factor to keep tasks within this limit.
MAX_SHARD_TOKENS = 10_000_000
# Number of occurrences after which a word's vector has mostly converged.
CONVERGENCE_OCCURRENCES = 100
# Initial vector components are uniform in (-INIT_RANGE, INIT_RANGE).
INIT_RANGE = 0.005
# A context vector is initialized to this multiple of the initial word vector. With the usual zero
# initialization, a shard would spend hundreds of thousands of tokens before either starts to grow.
CONTEXT_INIT_FACTOR = 60
# Number of negative samples per context word.
NEGATIVE_SAMPLES = 5
# A run of consecutive tokens shares its negative samples, and several runs form one mini-batch
# update. This turns training into matrix multiplications (Ji et al., 2016).
RUN_LENGTH = 32
NOISE_SAMPLES_PER_RUN = 32
RUNS_PER_UPDATE = 16
# Deltas are summed this many components at a time, because Spark skips code generation for an
# aggregate with hundreds of sums.
COMPONENTS_PER_SUM = 20

_WORD_COUNT_SCHEMA = StructType().add("word", "string").add("train_count", "long")
# The ``move`` column holds the word vector delta followed by the context vector delta.
_DELTA_SCHEMA = StructType(
    [*_WORD_COUNT_SCHEMA, StructField("move", ArrayType(FloatType()))]
)
_EMBEDDING_SCHEMA = StructType(
    [*_WORD_COUNT_SCHEMA, StructField("embedding", ArrayType(FloatType()))]
)


@dataclass(frozen=True)
class SkipGramOptions:
    """Hyperparameters for one skip-gram epoch. The learning rate decays linearly towards zero."""

    size: int = 100
    window: int = 5
    min_count: int = 5
    rate: float = 0.025
    seed: int = 42
    shards: int = 8
    phases: int = 3


def train_word_vectors(tokenized: DataFrame, options: SkipGramOptions) -> DataFrame:
    """Return ``word, train_count, embedding`` for each token with at least ``min_count`` occurrences.

    Documents are hash-partitioned on all columns, so an ID column prevents skew from duplicate texts.
    """
    spark = tokenized.sparkSession
    word_counts_df = (
        explode_tokens(tokenized).groupBy(col("token").alias("word")).count()
    )
    frequent_words_df = word_counts_df.filter(col("count") >= options.min_count).toDF(
        *_WORD_COUNT_SCHEMA.names
    )
    vocabulary_df = materialize(frequent_words_df, "vocabulary")
    num_tokens = vocabulary_df.agg(F.sum("train_count")).first()[0] or 0
    scale_factor = math.sqrt(
        max(1, num_tokens / (options.shards * options.phases * MAX_SHARD_TOKENS))
    )
    shards = math.ceil(scale_factor * options.shards)
    phases = math.ceil(scale_factor * options.phases)
    scaled_options = replace(options, shards=shards, phases=phases)
    # Per word, a worker holds the broadcast delta plus the two vectors being trained.
    can_broadcast = fits_broadcast(vocabulary_df, entry_bytes=16 * options.size)
    state_df = vocabulary_df.withColumn(
        "move", expr(f"array_repeat(0F, {2 * options.size})")
    )

    with create_scratch_folder(spark, "phases") as path:
        sharded_df = write_table(
            _assign_phases_and_shards(tokenized, phases, shards, options.seed),
            path,
            ["phase"],
        )
        state_folder = None
        for phase in range(phases):
            train_fn = functools.partial(_compute_shard_deltas, scaled_options, phase)
            deltas_df = Dictionary(state_df, is_small=can_broadcast).stream_chunks(
                sharded_df.filter(col("phase") == phase),
                shards,
                "draw",
                train_fn,
                _DELTA_SCHEMA,
            )
            previous_folder, state_folder = state_folder, create_scratch_folder(
                spark, "word-moves"
            )
            state_df = write_table(
                sum_deltas(
                    state_df, deltas_df, _get_delta_width(scaled_options, phase)
                ),
                state_folder.path,
            )
            if previous_folder:
                previous_folder.remove()
    return _finalize_vectors(state_df, options)


def _assign_phases_and_shards(
    tokenized: DataFrame, phases: int, shards: int, seed: int
) -> DataFrame:
    row_hash = xxhash64(lit(seed).cast("long"), *map(quoted, tokenized.columns))
    return tokenized.select(TOKENS, row_hash.alias("draw")).selectExpr(
        "*",
        f"int(pmod(draw, {phases})) AS phase",
        f"int(pmod(xxhash64(draw), {shards})) AS {CHUNK_COL}",
    )


def _get_delta_width(options: SkipGramOptions, phase: int) -> int:
    """Return the number of delta components to keep. The last phase drops the context vectors."""
    return options.size if phase == options.phases - 1 else 2 * options.size


def _compute_shard_deltas(
    options: SkipGramOptions,
    phase: int,
    shard: Iterator[pa.ListArray],
    index: WordIndex,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the weighted delta for each word in it.

    Only one ID per token and two vectors per word stay in memory. The rest is streamed in batches.
    """
    corpus, doc_ends, entry_to_word_id = _encode_tokens(shard, index)
    if not len(corpus):
        return
    word_counts = np.zeros(entry_to_word_id.max() + 1, np.int64)
    np.add.at(word_counts, corpus, 1)

    def iter_initial_params() -> (
        Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]
    ):
        for entry_range, entries in index.scan():
            is_used = entry_to_word_id[entry_range] >= 0
            if used_entries := entries.filter(is_used):
                init_vectors = _initialize_vectors(
                    used_entries["word"].to_pylist(), options
                )
                initial_params = np.hstack(
                    [init_vectors, CONTEXT_INIT_FACTOR * init_vectors]
                ) + to_matrix(used_entries["move"])
                yield used_entries, entry_to_word_id[entry_range][
                    is_used
                ], initial_params

    word_vectors, context_vectors = np.empty(
        (2, len(word_counts), options.size), np.float32
    )
    for _, word_ids, initial_params in iter_initial_params():
        word_vectors[word_ids], context_vectors[word_ids] = np.hsplit(initial_params, 2)
    progress = phase / options.phases, (phase + 1) / options.phases
    _train_shard(
        word_vectors, context_vectors, corpus, doc_ends, word_counts, progress, options
    )
    for used_entries, word_ids, initial_params in iter_initial_params():
        other_shard_counts = (
            used_entries["train_count"].to_numpy()
            * (1 - 1 / options.shards)
            / options.phases
        )
        delta_weights = compute_delta_weights(
            word_counts[word_ids], other_shard_counts
        ).astype(np.float32)[:, None]
        trained_params = np.hstack([word_vectors[word_ids], context_vectors[word_ids]])
        deltas = to_list_array(
            delta_weights
            * (trained_params - initial_params)[:, : _get_delta_width(options, phase)]
        )
        yield pa.record_batch(
            [used_entries["word"], used_entries["train_count"], deltas],
            _DELTA_SCHEMA.names,
        )


def _encode_tokens(
    shard: Iterator[pa.ListArray], index: WordIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the known tokens as word IDs, the document end offsets, and each entry's word ID.

    IDs are assigned in order of first appearance, so they do not depend on the order of the
    dictionary entries. Unused entries get -1.
    """
    corpus, doc_ends = array("i"), array("q")
    entry_to_word_id = np.full(len(index.entries), -1, np.intc)
    next_word_id = 0
    for tokens in shard:
        doc_indices, entry_indices = index.known_tokens(tokens)
        new_entries = (
            pa.array(entry_indices[entry_to_word_id[entry_indices] < 0])
            .unique()
            .to_numpy()
        )
        entry_to_word_id[new_entries] = next_word_id + np.arange(len(new_entries))
        next_word_id += len(new_entries)
        doc_lengths = np.bincount(doc_indices)
        doc_ends.frombytes(
            (
                len(corpus) + np.cumsum(doc_lengths[doc_lengths > 0], dtype=np.int64)
            ).tobytes()
        )
        corpus.frombytes(entry_to_word_id[entry_indices].tobytes())
    return np.asarray(corpus), np.asarray(doc_ends), entry_to_word_id


def compute_delta_weights(
    shard_counts: np.ndarray, other_shard_counts: np.ndarray
) -> np.ndarray:
    """Return the weight of each word's delta, given its counts in this shard and in the others.

    A rare word's deltas are independent updates and should be summed. A frequent word converges to
    the same point in every shard, so its deltas should be averaged. Each occurrence is therefore
    weighted as if all occurrences had been trained in a single shard.
    """

    def gain_per_occurrence(occurrences: np.ndarray) -> np.ndarray:
        return -np.expm1(-occurrences / CONVERGENCE_OCCURRENCES) / occurrences

    return gain_per_occurrence(shard_counts + other_shard_counts) / gain_per_occurrence(
        shard_counts
    )


def sum_deltas(state_df: DataFrame, deltas_df: DataFrame, width: int) -> DataFrame:
    """Sum the first ``width`` delta components per word, with map-side partial aggregation."""
    offsets_sql = f"explode(sequence(0, {width - 1}, {COMPONENTS_PER_SUM})) AS offset"
    sums_sql = ", ".join(
        f"float(sum(get(move, offset + {i})))" for i in range(COMPONENTS_PER_SUM)
    )
    concat_sql = "flatten(sort_array(collect_list(struct(offset, part))).part)"
    return (
        state_df.union(deltas_df)
        .selectExpr("*", offsets_sql)
        .groupBy(*_WORD_COUNT_SCHEMA.names, "offset")
        .agg(expr(f"array({sums_sql}) AS part"))
        .groupBy(_WORD_COUNT_SCHEMA.names)
        .agg(expr(f"slice({concat_sql}, 1, {width}) AS move"))
    )


def _finalize_vectors(state_df: DataFrame, options: SkipGramOptions) -> DataFrame:
    """Add each word's delta to its initial vector and project out the mean delta direction.

    Negative sampling pushes all vectors in a common direction. It encodes only word frequency and
    would make every cosine similarity nearly 1, so it is removed (Mu and Viswanath, 2018).
    """

    def get_deltas(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["move"])[:, : options.size].astype(float)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += get_deltas(batch).sum(axis=0)

    mean_direction = sum_arrays(state_df.select("move"), (options.size,), accumulate)
    mean_direction /= np.linalg.norm(mean_direction) or 1.0

    def finalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _initialize_vectors(batch["word"].to_pylist(), options) + get_deltas(
            batch
        )
        embeddings = to_list_array(
            (vectors - np.outer(vectors @ mean_direction, mean_direction)).astype(
                np.float32
            )
        )
        return pa.record_batch(
            [batch["word"], batch["train_count"], embeddings], _EMBEDDING_SCHEMA.names
        )

    return map_batches(state_df, finalize_batch, _EMBEDDING_SCHEMA)


def _initialize_vectors(words: Sequence[str], options: SkipGramOptions) -> np.ndarray:
    hashers = (hashlib.shake_128(f"{options.seed}:{word}".encode()) for word in words)
    random_ints = np.frombuffer(
        b"".join(hasher.digest(2 * options.size) for hasher in hashers), "<i2"
    )
    return (
        ((random_ints + 0.5) * (INIT_RANGE / 2**15))
        .astype(np.float32)
        .reshape(-1, options.size)
    )


def _train_shard(
    word_vectors: np.ndarray,
    context_vectors: np.ndarray,
    corpus: np.ndarray,
    doc_ends: np.ndarray,
    word_counts: np.ndarray,
    progress: tuple[float, float],
    options: SkipGramOptions,
) -> None:
    """Update ``word_vectors`` and ``context_vectors`` in place with one pass over ``corpus``.

    ``corpus`` holds word IDs (row indices into both matrices) in text order, ``doc_ends`` the end
    offset of each document, and ``word_counts`` the frequency of each ID. ``progress`` is the
    fraction of the epoch completed before and after this shard.
    """
    rng = np.random.default_rng([options.seed % 2**32, len(corpus)])
    window = options.window
    noise_cdf = np.cumsum(word_counts**0.75)
    noise_cdf /= noise_cdf[-1]
    run_starts = rng.permutation(np.arange(0, len(corpus), RUN_LENGTH))
    offsets = np.arange(-window, RUN_LENGTH + window)
    run_slice = slice(window, -window)
    distance = np.abs(offsets[run_slice, None] - offsets)

    for batch_start in range(0, len(run_starts), RUNS_PER_UPDATE):
        rate = options.rate * (
            1 - float(np.interp(batch_start, (0, len(run_starts)), progress))
        )
        raw_positions = (
            run_starts[batch_start : batch_start + RUNS_PER_UPDATE, None] + offsets
        )
        positions = raw_positions.clip(0, len(corpus) - 1)
        in_corpus = positions == raw_positions
        doc_indices = np.where(
            in_corpus, np.searchsorted(doc_ends, positions, side="right"), -1
        )
        center_ids = corpus[positions[:, run_slice]]
        noise_ids = np.searchsorted(
            noise_cdf, rng.random((len(positions), NOISE_SAMPLES_PER_RUN))
        )
        target_ids = np.hstack([corpus[positions], noise_ids])

        # Axes below: run, center word, target word. A random window size favors nearby words.
        window_sizes = (
            rng.integers(1, window + 1, center_ids.shape) * in_corpus[:, run_slice]
        )
        is_context = (distance > 0) & (distance <= window_sizes[..., None])
        is_context &= doc_indices[:, run_slice, None] == doc_indices[:, None, :]
        pair_weights = np.empty((*center_ids.shape, target_ids.shape[1]), np.float32)
        pair_weights[..., :-NOISE_SAMPLES_PER_RUN] = is_context
        pair_weights[..., -NOISE_SAMPLES_PER_RUN:] = (
            is_context.sum(2, keepdims=True) * NEGATIVE_SAMPLES / NOISE_SAMPLES_PER_RUN
        )

        center_vectors = word_vectors[center_ids]
        target_vectors = context_vectors[target_ids]
        probabilities = 0.5 + 0.5 * np.tanh(0.5 * (center_vectors @ target_vectors.mT))
        error = -pair_weights * probabilities
        error[..., :-NOISE_SAMPLES_PER_RUN] += is_context
        _apply_gradient_update(word_vectors, center_ids, error, target_vectors, rate)
        _apply_gradient_update(
            context_vectors, target_ids, error.mT, center_vectors, rate
        )


def _apply_gradient_update(
    table: np.ndarray,
    rows: np.ndarray,
    error: np.ndarray,
    paired_vectors: np.ndarray,
    rate: float,
) -> None:
    """Apply a gradient step to ``table[rows]`` in place.

    A frequent word accumulates many gradients per update, all computed at the same point, and would
    overshoot. Each word's learning rate is therefore capped at the reciprocal of a bound on the
    curvature of its loss.
    """
    _, inverse_indices = np.unique(rows.ravel(), return_inverse=True)
    curvatures = (
        np.abs(error) @ (1 + np.vecdot(paired_vectors, paired_vectors))[..., None]
    )
    word_rates = rate / np.maximum(
        1, rate * np.bincount(inverse_indices, curvatures.ravel())
    )
    row_rates = word_rates.astype(np.float32)[inverse_indices].reshape(*rows.shape, 1)
    flat_indices = rows[..., None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(
        table.reshape(-1),
        flat_indices.ravel(),
        ((row_rates * error) @ paired_vectors).ravel(),
    )


def build_vector_dictionary(vectors_df: DataFrame, size: int) -> Dictionary:
    """Build a dictionary from the stored ``word, embedding`` rows with ``size`` finite components."""
    valid_df = vectors_df.filter(is_valid_vector("embedding", size))
    return Dictionary(valid_df.select("word", "embedding"), entry_bytes=4 * size)


def embed_documents(
    tokenized: DataFrame,
    dictionary: Dictionary,
    size: int,
    keep_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``keep_cols`` and the mean of each document's word vectors as an array.

    Out-of-vocabulary tokens count as zero vectors, and a document without tokens gets all zeros.
    """

    def embed_batch(batch: pa.RecordBatch, index: WordIndex) -> pa.RecordBatch:
        doc_indices, entry_indices = index.known_tokens(batch[TOKENS])
        embeddings = index.entries["embedding"].flatten().to_numpy().reshape(-1, size)
        encoded = pa.array(entry_indices).dictionary_encode()
        used_entries = encoded.dictionary.to_numpy()
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        covered_docs, doc_starts = np.unique(doc_indices, return_index=True)
        sums = np.zeros((batch.num_rows, size))
        for i in range(size):
            sums[covered_docs, i] = np.add.reduceat(
                embeddings[used_entries, i].astype(float)[word_ids], doc_starts
            )
        means = to_list_array(
            sums / np.maximum(token_counts(batch[TOKENS]), 1)[:, None]
        )
        return pa.record_batch(
            [*(batch[name] for name in keep_cols), means], [*keep_cols, output_col]
        )

    output_field = StructField(output_col, ArrayType(DoubleType()))
    schema = StructType([*(tokenized.schema[name] for name in keep_cols), output_field])
    documents = tokenized.selectExpr(*map(quoted, dict.fromkeys([*keep_cols, TOKENS])))
    return dictionary.map_documents(documents, embed_batch, schema)
