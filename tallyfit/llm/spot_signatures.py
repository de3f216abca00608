"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stop words are frequent in prose but rare in menus, ads and tables. A signature is a stop word (the
anchor) plus a short chain of the content words that follow it. A fingerprint is the set of a text's
signatures, so it captures the prose and ignores small amounts of surrounding boilerplate.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    floor,
    greatest,
    least,
    log,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyfit.llm.batches import make_arrow_udf, sizes_to_offsets
from tallyfit.llm.expressions import column, let, unique_column_name, sanitize_text
from tallyfit.llm.linking import to_fraction, group_similar_sets, build_prefix_index
from tallyfit.llm.words import (
    combine_hashes,
    distinct_per_text,
    hash_strings,
    tokenize_alphanumeric,
)
from tallyfit.sources.tables import materialize

# Articles, forms of "to be" and the most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an the is are was were be and of to that this with for
    der die das den dem ein eine ist sind und von zu mit nicht
    le la les un une des du est sont et de que dans pour
    el los las una es son y del con por para
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Extract spot signatures from text.

    A chain takes every ``spot_distance``-th content word after an anchor, up to ``chain_length``
    words. Words are lowercased alphanumeric tokens.

    If a text has no anchors, every word is treated as one. The same applies within an anchor-free
    segment that is longer than a chain's span and has at least ``stretch_words`` words or
    ``stretch_share`` of the text's words. Short menus are therefore ignored, but long lists are
    not. A text with no words uses its own hash as its only signature, so fingerprints are never
    empty.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    stretch_words: int = 40
    stretch_share: float = 0.25

    def signature_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the signatures of each non-null text as sorted 64-bit hashes."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        doc_indices = words.owners()
        is_anchor = words.are_among(self.anchors)
        anchor_counts = np.bincount(doc_indices[is_anchor], minlength=len(texts))
        chain_span = self.chain_length * self.spot_distance
        segment_ids = np.cumsum(is_anchor | (np.diff(doc_indices, prepend=-1) > 0))
        segment_lengths = np.bincount(segment_ids, ~is_anchor)[segment_ids]
        min_lengths = np.minimum(self.stretch_words, self.stretch_share * words.sizes)[
            doc_indices
        ]
        in_long_segment = (segment_lengths > chain_span) & (
            segment_lengths >= min_lengths
        )
        spots = np.flatnonzero(
            is_anchor | in_long_segment | (anchor_counts == 0)[doc_indices]
        )
        content_starts = np.cumsum(~is_anchor)[spots]
        content_ends = sizes_to_offsets(words.sizes - anchor_counts)[1:][
            doc_indices[spots]
        ]
        chain_offsets = range(self.spot_distance - 1, chain_span, self.spot_distance)
        signatures = combine_hashes(
            hashes[spots],
            hashes[~is_anchor],
            content_starts,
            content_ends,
            chain_offsets,
        )

        counts = np.bincount(doc_indices[spots], minlength=len(texts))
        empty_docs = np.flatnonzero(counts == 0)
        signatures = np.insert(
            signatures,
            sizes_to_offsets(counts)[empty_docs],
            hash_strings(texts.take(empty_docs)),
        )
        return distinct_per_text(signatures, np.maximum(counts, 1))


def with_fingerprints(
    documents: DataFrame,
    columns: Mapping[str, str] | None = None,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add fingerprints as arrays of longs. ``columns`` maps each output column to its text column.

    By default, ``fingerprint`` is computed from ``text``. Nulls are treated as empty strings, long
    texts are not truncated, and identical texts get identical fingerprints. Duplicate rows are
    preserved, as are other columns unless an output column overwrites them. Empty input returns an
    empty result.
    """
    columns = columns or {"fingerprint": "text"}
    fields = [f"text_{index}" for index in range(len(columns))]

    def compute_fingerprints(batch: pa.StructArray) -> pa.StructArray:
        texts = pa.concat_arrays(batch.flatten()).dictionary_encode()
        fingerprints = method.signature_sets(texts.dictionary)
        indices_by_field = texts.indices.to_numpy().reshape(len(fields), -1)
        return pa.StructArray.from_arrays(
            [fingerprints.take(indices) for indices in indices_by_field], fields
        )

    result_type = ", ".join(f"{field} array<bigint>" for field in fields)
    texts = struct(
        *(sanitize_text(name).alias(f) for name, f in zip(columns.values(), fields))
    )
    temp_col = unique_column_name(documents, "found_fingerprints")
    return (
        documents.withColumn(
            temp_col, make_arrow_udf(lambda: compute_fingerprints, result_type)(texts)
        )
        .withColumns(
            {name: col(temp_col)[field] for name, field in zip(columns, fields)}
        )
        .drop(temp_col)
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return a partition id that differs by at most one for pairs with similarity >= ``threshold``."""
    # Widen the partitions slightly so that rounding errors cannot separate a matching pair.
    return floor(log(length) / math.log(1.01 / threshold))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity, or null if the fingerprints' size ratio is below ``threshold``."""
    sizes = size(left), size(right)
    intersection_size = size(array_intersect(left, right))
    similarity = let(
        intersection_size, lambda count: count / (sizes[0] + sizes[1] - count)
    )
    return when(least(*sizes) / greatest(*sizes) >= threshold, similarity)


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return a SHA-256 hex digest that identifies the fingerprint."""
    return sha2(fingerprint.cast("string"), 256)


def find_similar_fingerprint_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    method: SpotSigs = SpotSigs(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_signatures``, ``component_id`` and ``kept``.

    Every pair of fingerprints with a Jaccard similarity of at least ``threshold`` is linked.
    Fingerprints are partitioned by length so that matches fall in the same or adjacent partitions.
    Within those, only fingerprints that share a rare signature are compared (prefix filtering).

    Null and empty texts are equivalent. Ids must be integers, and rows that share one are treated
    as a single document. Rows with a null id are kept with a null ``component_id``. Other columns
    are ignored.
    """
    ratio = to_fraction(threshold)
    texts = documents.select(column(id_col).cast("long"), column(text_col)).toDF(
        "node", "text"
    )
    fingerprints = materialize(
        with_fingerprints(texts, {"members": "text"}, method).drop("text"), "spots"
    )
    partition = length_partition(col("size"), threshold)

    def assign_buckets(distinct_sets: DataFrame) -> DataFrame:
        prefixes = materialize(build_prefix_index(distinct_sets, ratio), "prefixes")
        buckets = array(*(xxhash64("member", partition + shift) for shift in (0, 1)))
        return prefixes.select(explode(buckets).alias("bucket"), "node", "size")

    def get_fingerprints(nodes: DataFrame) -> DataFrame:
        return fingerprints.join(nodes, "node", "semi")

    summaries = fingerprints.withColumns(
        {"size": size("members"), "digest": unhex(fingerprint_digest(col("members")))}
    )
    groups = group_similar_sets(summaries, assign_buckets, get_fingerprints, ratio)
    return groups.toDF(id_col, "n_signatures", "component_id", "kept")
